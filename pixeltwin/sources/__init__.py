"""Sources and sinks: tables, manifests, object stores, snapshots and SQL databases."""

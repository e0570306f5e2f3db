"""Prepare text corpora for training language models: filter, deduplicate, scan, score, tokenise and pack.

Every operator takes and returns DataFrames. Unless its docstring says otherwise, null text is treated as empty,
null and duplicate ids pass through unchanged, empty input produces empty output, and columns that are not
specified in the call are ignored, regardless of their names.
"""

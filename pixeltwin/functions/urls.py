"""SQL expressions over object keys and file names."""

from string import ascii_lowercase, ascii_uppercase

# Key prefixes for images registered by their owners and for images uploaded as search queries.
POOL_PREFIX = "pool/"
UPLOAD_PREFIX = "usr_upload/"

# File extensions that users may upload.
ALLOWED_EXTENSIONS = ("txt", "pdf", "png", "jpg", "jpeg", "gif")


def extract_folder(url: str) -> str:
    """Extract the part of the key before the first slash, or an empty string if there is no slash."""
    return f"if(contains({url}, '/'), substring_index({url}, '/', 1), '')"


def is_pool_file(url: str) -> str:
    return f"startswith({url}, '{POOL_PREFIX}')"


def extract_pool_image_id(url: str) -> str:
    """Extract the image id from a key of the form ``pool/<id>-<name>``."""
    return f"substring_index(substr({url}, {len(POOL_PREFIX) + 1}), '-', 1)"


def extract_extension(filename: str) -> str:
    """Extract the text after the last dot with ASCII letters lower-cased, or null if there is no dot."""
    suffix = f"substring_index({filename}, '.', -1)"
    return f"if(contains({filename}, '.'), translate({suffix}, '{ascii_uppercase}', '{ascii_lowercase}'), NULL)"

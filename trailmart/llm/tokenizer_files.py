"""Tokenizer vocabulary files, which are read on the driver and broadcast to executors."""

import os
from pathlib import Path


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file as bytes, resolving relative paths against ``TOKENIZER_DIR``."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()

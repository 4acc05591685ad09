"""Readers for public tokenizer files. The files are read on the driver and shipped to executors with the job."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file as text. Relative paths are resolved against TOKENIZER_DIR, if it is set."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_text(
        encoding="utf-8"
    )


def read_bpe_tokens(path: str) -> list[bytes]:
    """Read the tokens from a BPE rank file, where each line holds a base64-encoded token and its rank."""
    return [
        base64.b64decode(line.split()[0])
        for line in read_vocabulary(path).splitlines()
        if line.strip()
    ]

"""Locate and read the vocabulary files of public tokenizers. The files are read only on the driver."""

from __future__ import annotations

import base64
import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Give the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


def read_ranked_tokens(path: str | Path) -> list[bytes]:
    """Read the tokens from a rank file, in which each line has a base64-encoded token and its rank."""
    lines = [line.split() for line in Path(path).read_bytes().splitlines()]
    return [base64.b64decode(fields[0]) for fields in lines if len(fields) == 2]

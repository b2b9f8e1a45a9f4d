"""Load Hugging Face ``tokenizers`` files and broadcast them to Spark tasks."""

import json
import os
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from yearbook.llm.caching_encoder import CachingEncoder
from yearbook.llm.texts import TextBatch

TOKEN_ID = np.dtype("<u4")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A tokenizer that is read on the driver, broadcast, and loaded once per Python worker.

    It never adds special tokens, truncates or pads, regardless of the settings in the tokenizer file.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        # Workers reuse broadcast values across tasks, so the loaded tokenizer and encoder cache are stored there too.
        self._shared = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )

    def loaded(self) -> Tokenizer:
        """Return the process-local ``Tokenizer``, loading it on first use."""
        state = self._shared.value
        if "tokenizer" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["tokenizer"] = Tokenizer.from_str(state["definition"])
            state["tokenizer"].no_truncation()
            state["tokenizer"].no_padding()
        return state["tokenizer"]

    def is_byte_level(self) -> bool:
        """Return whether this is a plain byte-level BPE, whose tokens concatenate to exactly the input bytes."""
        config = json.loads(self._shared.value["definition"])
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                model.get(option)
                for option in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not any(
                token[option]
                for token in added_tokens
                for option in ("lstrip", "rstrip", "single_word")
            )
        )

    def added_tokens(self) -> dict[int, str]:
        """Return the added tokens by ID. Each is encoded as a single token wherever it occurs."""
        return {
            token_id: token.content
            for token_id, token in self.loaded().get_added_tokens_decoder().items()
        }

    def pieces(self) -> dict[int, bytes]:
        """Map each token ID of a byte-level tokenizer to its raw bytes."""
        # The vocabulary stores printable Latin-1 bytes as is and maps the rest, in order, to code points from U+0100.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=0x100)
        )
        vocabulary = self.loaded().get_vocab(with_added_tokens=False)
        added_tokens = {
            token_id: token.encode() for token_id, token in self.added_tokens().items()
        }
        return added_tokens | {
            token_id: token.translate(unicode_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
            if token_id not in added_tokens
        }

    def encode_each(self, strings: list[str]) -> list[bytes]:
        """Encode each string to token IDs, packed as little-endian unsigned 32-bit integers."""
        return self._encoder().encode_each(strings)

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Encode whole texts and return their concatenated token IDs and the offsets that delimit each text."""
        data, bounds = self._encoder().encode(texts)
        return data.view(TOKEN_ID), bounds // TOKEN_ID.itemsize

    def _encoder(self) -> CachingEncoder:
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingEncoder(self.loaded())
        return state["encoder"]

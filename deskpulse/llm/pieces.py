"""SentencePiece encoding and decoding with a table of distinct marked words.

SentencePiece writes a space as a marker at the start of the following word.
In a model whose pieces have markers only at their start, no piece reaches
from one marked word into the next, so a word has the same pieces wherever it
stands. Each distinct word of a slice of texts is therefore segmented once,
and its ids are put back at every position of the word.
"""

from __future__ import annotations

import os
import re
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from deskpulse.llm.batches import add_columns

MARK = "▁"
MARKED_WORD = re.compile(" +[^ ]*")


def read_model(path: str | None = None) -> bytes:
    """The model file; by default the 32k-piece model in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def check_model(model: bytes) -> None:
    """Raise ValueError unless words can be segmented on their own.

    That takes pieces without inner or final markers after other characters,
    and a model that leaves spaces and characters of a text as they are.
    """
    processor = SentencePieceProcessor(model_proto=model)
    crossing = re.compile(f"[^{MARK}]{MARK}")
    if any(crossing.search(processor.id_to_piece(i)) for i in range(processor.get_piece_size())):
        raise ValueError("the model has pieces that cross word markers")
    probe = "  Ａ  ﬁ b  "
    if processor.decode(processor.encode(probe)) != probe:
        raise ValueError("the model changes texts before it segments them")


def marked_words(text: str) -> list[str]:
    """The words of a text, each without the first of its markers.

    The library puts one marker before every text, so this is also what it
    takes to get the word's pieces from it.
    """
    text = text.replace(MARK, " ")
    if "  " not in text and not text.startswith(" "):
        return text.split(" ")
    return [word[1:] for word in MARKED_WORD.findall(" " + text)]


class WordTable:
    """Ids of the distinct marked words of the texts at hand."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        # The library returns nothing for an empty text, but a final space is a lone marker.
        self.lone_marker = [self.processor.piece_to_id(MARK)]

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text, put together from the ids of its words by position."""
        split = [marked_words(text) if text else [] for text in texts]
        order = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(split)))}
        pieces = self.processor.encode(list(order), num_threads=1)
        if "" in order:
            pieces[order[""]] = self.lone_marker
        table = np.fromiter(chain.from_iterable(pieces), np.int32)
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        begins = np.cumsum(sizes) - sizes

        words = np.fromiter(map(order.__getitem__, chain.from_iterable(split)), np.int64)
        lengths = sizes[words]
        ends = np.append(0, np.cumsum(lengths))
        ids = table[np.repeat(begins[words] - ends[:-1], lengths) + np.arange(ends[-1])]
        texts_end = np.cumsum([0, *map(len, split)])
        return pa.ListArray.from_arrays(pa.array(ends[texts_end], pa.int32()), pa.array(ids))


def encode(documents: DataFrame, model: bytes, keep: list[str] | None = None) -> DataFrame:
    """Add ``piece_ids``, the ids of every whole text without begin and end ids.

    Null and empty texts have no ids.
    """
    check_model(model)

    def start():
        table = WordTable(model)
        return lambda texts: (table.encode(texts.to_pylist()),)

    return add_columns(documents, ["text"], "piece_ids array<int>", start, keep)


def decode(encoded: DataFrame, model: bytes, keep: list[str] | None = None) -> DataFrame:
    """Add ``decoded``, the text of ``piece_ids``; null ids give an empty text."""
    def start():
        processor = SentencePieceProcessor(model_proto=model)

        def compute(ids: pa.ListArray):
            flat = ids.flatten().to_numpy().tolist()
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()]).tolist()
            return (processor.decode([flat[a:b] for a, b in pairwise(ends)]),)
        return compute

    return add_columns(encoded, ["piece_ids"], "decoded string", start, keep)


def digests(decoded: DataFrame) -> DataFrame:
    """Per document the number of ids and digests of its ids and its decoded text."""
    ids = F.concat_ws(",", F.col("piece_ids").cast("array<string>"))
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
                          F.sha2(ids, 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))

"""Search for benchmark passages in documents by Wu-Manber multi-pattern search.

Texts are sequences of words: lower-cased runs of letters and digits. The
patterns are all windows of ten consecutive words of the benchmark items. The
search looks at the last two words under the current window: a shift table
tells how far it may jump when no pattern can end there, which for ordinary
text is nine words at a time. Where it can't jump, the patterns that end in
this pair are compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.llm.batches import add_columns, utf8
from deskpulse.session import run_folder

WINDOW = 10
# Words of benchmark text that one search holds in memory, about 300 MB; more take further passes.
MAX_WORDS = 400_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else
               b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of digits, a-z and characters beyond ASCII."""
    return text.translate(_LOWER).split()


class Patterns:
    """Shift table and suffix buckets for patterns of one length in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.jump = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[tuple[bytes, ...], set[int]]] = {}

    def add(self, pattern: tuple[bytes, ...], item: int | None) -> None:
        for end in range(self.block, self.length + 1):
            pair = pattern[end - self.block:end]
            self.shift[pair] = min(self.shift.get(pair, self.jump), self.length - end)
        items = self.buckets.setdefault(pattern[-self.block:], {}).setdefault(pattern, set())
        if item is not None:
            items.add(item)

    def search(self, text: list[bytes]) -> Iterator[tuple[int, set[int]]]:
        """Start and items of each occurrence, from left to right; items without id are not named."""
        shift, jump, length, block = self.shift, self.jump, self.length, self.block
        end, n = length, len(text)
        while end <= n:
            pair = tuple(text[end - block:end])
            step = shift.get(pair, jump)
            if step == 0:
                found = self.buckets[pair].get(tuple(text[end - length:end]))
                if found is not None:
                    yield end - length, found
                step = 1
            end += step


def compile_patterns(items: list[tuple[int | None, bytes]]) -> list[Patterns]:
    """One search per pattern length: ten words, and the lengths of shorter items."""
    by_length: dict[int, Patterns] = {}
    for item, text in items:
        found = words(text)
        length = min(WINDOW, len(found))
        for start in range(len(found) - length + 1 if length else 0):
            by_length.setdefault(length, Patterns(length)).add(
                tuple(found[start:start + length]), item)
    return list(by_length.values())


def item_blocks(benchmark: DataFrame, max_words: int) -> Iterator[list[tuple[int | None, bytes]]]:
    """The items in blocks of bounded size, fetched one partition at a time."""
    block, held = [], 0
    rows = benchmark.where("text is not null").select("item_id", "text")
    for item, text in rows.toLocalIterator():
        data = text.encode()
        block.append((item, data))
        held += len(words(data))
        if held >= max_words:
            yield block
            block, held = [], 0
    if block:
        yield block


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The union of spans as sorted spans that don't touch."""
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [(a, b) for a, b in out]


def find_passages(spark: SparkSession, documents: DataFrame, benchmark: DataFrame,
                  keep: list[str] | None = None, max_words: int = MAX_WORDS) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``hit_items`` to the documents.

    ``hit_spans`` are the parts of a text, as [start, end) in words, covered by
    benchmark windows, and ``hit_items`` the sorted ids of the items that the
    windows come from. An item of fewer than ten words is one window. Items
    without words or text are never found, equal items all are. Words of items
    without id count as hit, but ``hit_items`` can't name these. Null and empty
    texts have no words and no hits.

    Benchmarks are small next to a corpus. One larger than ``max_words`` is
    searched in several passes with a written table between them, so that a
    task never holds more than one block of patterns.
    """
    added = "n_words long, hit_spans array<array<int>>, hit_items array<long>"

    def search(df: DataFrame, block: list[tuple[int | None, bytes]], first: bool) -> DataFrame:
        shared = spark.sparkContext.broadcast(block)

        def start():
            searches = compile_patterns(shared.value)

            def compute(texts: pa.Array, spans=None, items=None):
                before = [([], [])] * len(texts) if first else list(
                    zip(spans.to_pylist(), items.to_pylist(), strict=True))
                sizes, all_spans, all_items = [], [], []
                for data, (old_spans, old_items) in zip(utf8(texts), before, strict=True):
                    text = words(data)
                    hits, found = [tuple(s) for s in old_spans], set(old_items)
                    for patterns in searches:
                        for at, which in patterns.search(text):
                            hits.append((at, at + patterns.length))
                            found |= which
                    sizes.append(len(text))
                    all_spans.append(merged(hits))
                    all_items.append(sorted(found))
                return sizes, all_spans, all_items
            return compute

        inputs = ["text"] if first else ["text", "hit_spans", "hit_items"]
        return add_columns(df, inputs, added, start, keep if last else None)

    blocks = item_blocks(benchmark, max_words)
    block, following = next(blocks, []), next(blocks, None)
    first, last, df = True, following is None, documents
    while not last:
        out = run_folder(spark, "benchmark-pass")
        search(df, block, first).write.parquet(out)
        df, first = spark.read.parquet(out), False
        block, following = following, next(blocks, None)
        last = following is None
    return search(df, block, first)


def contamination(found: DataFrame) -> DataFrame:
    """Sum up spans and items per document: counts, a digest of the items and a flag."""
    hit = F.aggregate("hit_spans", F.lit(0).cast("long"),
                      lambda n, s: n + (s[1] - s[0]).cast("long"))
    ids = F.array_sort(F.col("hit_items").cast("array<string>"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", ids), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))

"""Phrases whose words occur together more often than apart, per language.

Every word position is the start of one sequence of up to four words. Tasks
build weighted automata of the sequences in their texts, cut them at common
borders, and unite them range by range. The counts of all phrases are then sums
over ranges of sequences with the same beginning.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskpulse.llm.automata import Automaton, merged, sorted_words
from deskpulse.llm.batches import slices, utf8
from deskpulse.session import run_folder
from deskpulse.sources.sinks import planned_partitions

MIN_COUNT = 30
# A longer candidate replaces its parts from this share of their count.
REPLACES_PERCENT = 80
SCORE_SCALE = 2_000_000
NO_LANGUAGE = "und"

# Texts that a task turns into one automaton, and stored bytes behind one range.
TEXT_BYTES = 3 << 20
RANGE_BYTES = 4 << 20
# Texts sampled to place the borders, and sequences kept of them.
SAMPLE_BYTES = 16 << 20
SAMPLE_SEQUENCES = 200_000

BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b".........")


def text_automaton(texts: list[bytes], languages: list[bytes]) -> Automaton | None:
    """Count the sequences of language and up to four words that start at each word.

    Capitals A to Z count as small letters. Sequences end at punctuation and
    line ends. None if there are no words.
    """
    words: list[bytes] = []
    names: list[bytes] = []
    lengths: list[int] = []
    by_language = sorted(range(len(texts)), key=languages.__getitem__)
    for language, rows in groupby(by_language, languages.__getitem__):
        text = b".".join([texts[i] for i in rows]).lower().translate(BREAKS)
        found = text.replace(b".", b" . ").split()
        words += found
        words.append(b".")
        names.append(language)
        lengths.append(len(found) + 1)
    numbers, dictionary = sorted_words(pa.array([*words, *names], pa.binary()))
    text, names_at = numbers[:len(words)], numbers[len(words):]
    # The last word is a full stop.
    found = Automaton.of_text(dictionary, np.repeat(names_at, lengths), np.where(text == text[-1], 0, text))
    return found if len(found.paths) else None


def _automata(batches: Iterator[pa.RecordBatch]) -> Iterator[Automaton]:
    for batch in batches:
        for part in slices(batch, TEXT_BYTES):
            found = text_automaton(utf8(part.column(0)), utf8(part.column(1)))
            if found:
                yield found


def range_borders(texts: DataFrame) -> list[tuple[bytes, ...]]:
    """Sequences that cut all sequences into ranges of about equal size.

    They come from a sample of the texts, whose size doesn't grow with the
    table. Borders decide only which task does what, never a result.
    """
    ranges = planned_partitions(texts, RANGE_BYTES)

    def sequences(batches):
        for found in _automata(batches):
            # As many as borders need: an even spread over the sorted sequences.
            step = -(-len(found.paths) // 2000)
            yield pa.RecordBatch.from_arrays(
                [pa.array([list(found.path(i)) for i in range(0, len(found.paths), step)],
                          pa.list_(pa.binary())),
                 pa.array([step] * len(range(0, len(found.paths), step)), pa.int64())],
                names=["sequence", "weight"])

    share = min(1.0, 1 / planned_partitions(texts, SAMPLE_BYTES))
    rows = (texts.sample(share, 11).mapInArrow(sequences, "sequence array<binary>, weight long")
            .limit(SAMPLE_SEQUENCES).collect())
    rows.sort(key=lambda r: r.sequence)
    weights = np.cumsum([r.weight for r in rows])
    wanted = np.arange(1, ranges) * (weights[-1] / ranges) if len(rows) else []
    return sorted({tuple(map(bytes, rows[i].sequence)) for i in np.searchsorted(weights, wanted)})


def phrase_counts(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang, phrase, size, f``: how often phrases of one to four words occur.

    Phrases under ``min_count`` are left out. The empty phrase counts all words
    of a language. Overlapping occurrences count each.
    """
    texts = documents.select("text", F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"))
    borders = range_borders(texts)

    def count(batches):
        for found in _automata(batches):
            parts = list(found.cut(borders))
            yield pa.RecordBatch.from_arrays(
                [pa.array([n for n, _ in parts], pa.int32()),
                 pa.array([a.dump() for _, a in parts], pa.binary())],
                names=["range", "automaton"])

    def unite(batches):
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(),
                                                        batch.column(1).to_pylist()))
        for _, same in groupby(rows, lambda row: row[0]):
            whole = merged(Automaton.load(data) for _, data in same)
            found = list(whole.beginnings(
                lambda length, n: (n >= min_count) | (length == 1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p, _ in found], pa.binary()),
                 pa.array([b" ".join(p[1:]) for p, _ in found], pa.binary()),
                 pa.array([len(p) - 1 for p, _ in found], pa.int32()),
                 pa.array([n for _, n in found], pa.int64())],
                names=["lang", "phrase", "size", "f"])

    return (texts.mapInArrow(count, "range int, automaton binary")
            .repartition("range").sortWithinPartitions("range")
            .mapInArrow(unite, "lang binary, phrase binary, size int, f long")
            .groupBy(F.col("lang").cast("string"), F.col("phrase").cast("string"), "size")
            .agg(F.sum("f").alias("f"))
            .where((F.col("f") >= min_count) | (F.col("size") == 0)))


def _words(first, count):
    return F.array_join(F.slice("words", first, count), " ")


def rank_phrases(counts: DataFrame, top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best.

    A phrase is as strong as its weakest cut: twice its count over the counts
    of the two parts, from 0 to 1,000,000. The relation from phrases to their
    parts is composed with that from phrases to counts. Phrases that mostly
    occur inside a longer one are left out.
    """
    phrases = (counts.where("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"))
               .withColumn("words", F.split("phrase", " ")))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    sides = cuts.select("lang", "phrase", "a", "k", F.inline(F.array(
        F.struct(F.lit(True).alias("first"), _words(F.lit(1), F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("first"),
                 _words(F.col("k") + 1, F.col("size") - F.col("k")).alias("part")))))
    known = counts.select("lang", F.col("phrase").alias("part"), "f")
    wide = "decimal(20,0)"
    scored = (sides.join(known, ["lang", "part"])
              .groupBy("lang", "phrase", "a", "k")
              .agg(F.max(F.when(F.col("first"), F.col("f"))).alias("l"),
                   F.max(F.when(~F.col("first"), F.col("f"))).alias("r"))
              .withColumn("score", F.expr(
                  f"(cast({SCORE_SCALE} as {wide}) * cast(a as {wide}))"
                  f" div (cast(l as {wide}) + cast(r as {wide}))"))
              .groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("weakest")))
    inner = (phrases.where("size > 2")
             .withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", _words(F.col("start"), F.col("length")).alias("phrase"))
             .agg(F.max("a").alias("longer")))
    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("longer").isNull()
                   | (100 * F.col("longer") < REPLACES_PERCENT * F.col("a"))))
    best = Window.partitionBy("lang").orderBy(F.desc("weakest.score"), F.desc("a"), "phrase")
    total = counts.where("size = 0").select("lang", F.col("f").alias("n"))
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(total, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l",
                    "weakest.r", "n", "weakest.score"))


def find_phrases(spark: SparkSession, documents: DataFrame, top: int = 2000) -> DataFrame:
    """The strongest phrases of two to four words in each language of ``documents``.

    Null texts have no words, and a null ``lang`` counts as ``und``. Repeated
    rows count each time. Without words there are no rows. Counts are stored
    in the shared work folder before they are ranked.
    """
    folder = run_folder(spark, "phrase_counts")
    phrase_counts(documents).write.parquet(folder)
    return rank_phrases(spark.read.parquet(folder), top)

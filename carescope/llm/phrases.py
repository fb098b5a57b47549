"""Mine phrases that belong together, by multikey quicksort of suffix pointers.

Every word position of the corpus is a pointer to the words that follow it, up to the longest phrase or the end of its piece of
text.  The pointers are routed by their leading words, over ranges, to tasks that sort them word by word: a pivot word
splits a partition in three, and the equal part, whose size is the count of its phrase, goes on with the next word.  Parts
that are smaller than ``min_count`` are abandoned.  A phrase that lies across the border of two ranges is counted in parts, so
even a word that begins a third of all pointers is spread over many tasks.

Words are lower-cased (A-Z) and stand between blanks and tabs.  Phrases don't cross ``. , ; : ! ?`` or line ends.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import work_table

#: Words in the longest phrase.
LONGEST = 5
#: Bytes of lower-cased text, with a line feed for what ends a piece and a blank for a tab.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 10 if chr(b) in ".,;:!?\n\x0b\f\r" else 32 if b == 9 else b for b in range(256))
#: Bytes of a text that are split into words at a time.
CHUNK = 1 << 20
#: Distinct words, and pointers, that a task gathers before it sends them on.
GATHERED = 1_000_000
#: Frequent words up to which every task knows them all, and bits that hold the number of one.
KNOWN_WORDS = 1_000_000
BITS = 21
#: Pointers in a range.
RANGE = 2_000_000
UNKNOWN_LANGUAGE = "und"


def words_of(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text in order, in parts, with ``\\n`` between pieces."""
    plain, at = (text or b"").translate(PLAIN), 0
    while at < len(plain):
        end = plain.find(b" ", at + CHUNK)
        end = len(plain) if end < 0 else end
        yield list(filter(None, plain[at:end].replace(b"\n", b" \n ").split(b" ")))
        at = end


def count_words(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, word, n) of every word with at least ``min_count`` occurrences in a language, and of all of a language's words
    together, where ``word`` is null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in counts.items():
                found.pop(b"\n", None)
                columns = [[lang] * (len(found) + 1), [*found, None], [*found.values(), found.total()]]
                kinds = pa.string(), pa.binary(), pa.int64()
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["lang", "word", "n"])
            counts.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                own = counts.setdefault(lang, Counter())
                for words in words_of(text.as_py()):
                    own.update(words)
            if sum(map(len, counts.values())) > GATHERED:
                yield from flush()
        yield from flush()

    found = docs.mapInArrow(run, "lang string, word binary, n long")
    return found.groupBy("lang", "word").agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | F.col("word").isNull())


def packed(runs: np.ndarray) -> np.ndarray:
    """Two numbers for each run of codes of ``BITS`` bits, in the same order."""
    first = (runs[:, 0] << BITS) + runs[:, 1]
    return np.column_stack([first, (runs[:, 2] << 2 * BITS) + (runs[:, 3] << BITS) + runs[:, 4]])


def unpacked(pairs: np.ndarray) -> np.ndarray:
    places = [(0, BITS), (0, 0), (1, 2 * BITS), (1, BITS), (1, 0)]
    return np.column_stack([(pairs[:, column] >> shift) & (1 << BITS) - 1 for column, shift in places])


def pointers(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of 2 to ``LONGEST`` codes from every position on, sorted, zeros after a run's end; and their counts."""
    following = np.lib.stride_tricks.sliding_window_view(np.append(codes, np.zeros(LONGEST, np.int64)), LONGEST)[: len(codes)]
    runs = following[(following[:, 0] != 0) & (following[:, 1] != 0)]
    for i in range(2, LONGEST):
        runs[:, i] *= runs[:, i - 1] != 0
    keys = packed(runs)  # equal for equal runs, which so come together, also where codes have more bits
    runs = runs[np.lexsort((keys[:, 1], keys[:, 0]))]
    starts = np.flatnonzero(np.append(True, (runs[1:] != runs[:-1]).any(axis=1))[: len(runs)])
    return runs[starts], np.diff(starts, append=len(runs))


def sorted_counts(runs: np.ndarray, counts: np.ndarray, min_count: int) -> list[tuple[list[int], int]]:
    """Phrases of two or more codes with their counts in ``runs``, by three-way multikey quicksort.

    Those below ``min_count`` are left out, unless they hold the first or last run: they may go on in the next range."""
    found, parts = [], [(np.arange(len(runs)), 0)]
    while parts:
        rows, depth = parts.pop()
        if counts[rows].sum() < min_count:
            continue
        column = runs[rows, depth]
        pivot = column[len(column) // 2]
        equal = rows[column == pivot]
        if len(equal) < len(rows):
            parts += [(rows[column < pivot], depth), (rows[column > pivot], depth)]
        total = counts[equal].sum()
        if pivot and total >= min_count:
            if depth:
                found.append((runs[equal[0], : depth + 1].tolist(), int(total)))
            if depth + 1 < LONGEST:
                parts.append((equal, depth + 1))
    border = set()
    for end in (np.min, np.max):
        rows = np.arange(len(runs))
        for depth in range(LONGEST if len(runs) else 0):
            rows = rows[runs[rows, depth] == end(runs[rows, depth])]
        for size in range(2, LONGEST + 1 if len(runs) else 0):
            if runs[rows[0], size - 1]:
                border.add(tuple(runs[rows[0], :size].tolist()))
    for phrase in border:
        total = counts[(runs[:, : len(phrase)] == phrase).all(axis=1)].sum()
        if total < min_count:
            found.append((list(phrase), int(total)))
    return found


def count_phrases(docs: DataFrame, words: DataFrame, min_count: int, known_words: int) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of two or more words as (codes, n), and the frequent words with their ``code``.

    Up to ``known_words`` frequent words are numbered and known to every task, so pointers end before all others.  Beyond
    that a word's code is a 64-bit hash, and infrequent words travel too until the sort abandons them."""
    frequent = words.where("word is not null")
    size, occurrences = frequent.agg(F.count("*"), F.sum("n")).first()
    if size <= known_words:
        number = F.row_number().over(Window.orderBy(F.desc("n"), "lang", "word")).cast("long")
        coded = work_table(frequent.withColumn("code", number), "phrase-words")
        known: dict[str, dict[bytes, int]] | None = {}
        for r in coded.collect():
            known.setdefault(r["lang"], {})[bytes(r["word"])] = r["code"]
    else:
        coded, known = frequent.withColumn("code", F.xxhash64("lang", "word")), None
        occurrences = words.where("word is null").agg(F.sum("n")).first()[0]

    def coder(lang: str):
        if known is not None:
            of = known.get(lang, {}).get
            return lambda words: np.fromiter((of(w, 0) for w in words), np.int64, len(words))
        seed = xxhash.xxh64_intdigest(lang, 42)
        code = lambda w: 0 if w == b"\n" else xxhash.xxh64_intdigest(w, seed)
        return lambda words: np.fromiter(map(code, words), np.uint64, len(words)).view(np.int64)

    names = ["first", "rest"] if known is not None else [f"w{i}" for i in range(LONGEST)]

    def point(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, size, coders = [], 0, {}

        def flush() -> pa.RecordBatch:
            runs, counts = pointers(np.concatenate(gathered) if gathered else np.zeros(0, np.int64))
            columns = np.ascontiguousarray((runs if known is None else packed(runs)).T)
            return pa.RecordBatch.from_arrays([*map(pa.array, columns), pa.array(counts)], [*names, "n"])

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                coders[lang] = coders.get(lang) or coder(lang)
                gathered += [coders[lang](words) for words in words_of(text.as_py())]
                gathered.append(np.zeros(1, np.int64))
                size += sum(map(len, gathered[-2:]))
                if size > GATHERED:
                    yield flush()
                    gathered, size = [], 0
        yield flush()

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if parts := list(batches):
            table = pa.Table.from_batches(parts)
            runs = np.column_stack([table.column(name).to_numpy() for name in names])
            rows = sorted_counts(runs if known is None else unpacked(runs), table.column("n").to_numpy(), min_count)
            columns = [pa.array([r[0] for r in rows], pa.list_(pa.int64())), pa.array([r[1] for r in rows], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["codes", "n"])

    schema = ", ".join(f"{name} long" for name in [*names, "n"])
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), (occurrences or 0) // RANGE)
    routed = docs.mapInArrow(point, schema).repartitionByRange(ranges, *names)
    found = routed.mapInArrow(sort, "codes array<long>, n long").groupBy("codes").agg(F.sum("n").alias("n"))
    return found.where(F.col("n") >= min_count), coded


def mine_phrases(docs: DataFrame, min_count: int = 100, absorb: int = 100, k: int = 2000, known_words: int = KNOWN_WORDS) -> DataFrame:
    """The ``k`` phrases of each language whose words belong together most.

    ``docs`` has text and lang; a null lang is ``und``, a null text is empty.  A phrase of 2 to 5 words that occurs ``a`` >=
    ``min_count`` times is cut where its parts, found ``l`` and ``r`` times, tell least: its ``score`` is the lowest of
    1000 * a * n / (l * r), rounded down, with ``n`` words in the language; ties go to the shorter first part.  A phrase is left out
    if a longer one around it has at least ``absorb`` percent of its occurrences.  Equal scores are ranked by ``a``, then by phrase.
    """
    known = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.col("text").cast("string").cast("binary").alias("text"),
    )
    words = work_table(count_words(known, min_count), "word-counts")
    phrases, coded = count_phrases(known, words, min_count, known_words)
    phrases = work_table(phrases, "phrase-counts")
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))
    counts = phrases.union(coded.select(F.array("code"), "n"))

    cuts = phrases.select("codes", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("cut")).select(
        "codes", "a", "cut", F.slice("codes", 1, F.col("cut")).alias("left"), F.slice("codes", F.col("cut") + 1, LONGEST).alias("right")
    )
    around = phrases.where(F.size("codes") > 2).select(
        F.col("n").alias("longer"), "codes", F.explode(F.sequence(F.lit(2), F.size("codes") - 1)).alias("size")
    )
    inner = F.transform(F.sequence(F.lit(1), F.size("codes") - F.col("size") + 1), lambda i: F.slice("codes", i, F.col("size")))
    around = around.select("longer", F.explode(inner).alias("codes")).groupBy("codes").agg(F.max("longer").alias("longer"))
    kept = cuts.join(around, "codes", "left").where(F.coalesce(100 * F.col("longer") < absorb * F.col("a"), F.lit(True)))

    spelled = (
        phrases.select("codes", F.posexplode("codes").alias("at", "code"))
        .join(coded.select("code", "lang", F.col("word").cast("string").alias("word")), "code")
        .groupBy("codes")
        .agg(F.first("lang").alias("lang"), F.array_join(F.array_sort(F.collect_list(F.struct("at", "word")))["word"], " ").alias("phrase"))
    )
    exact = lambda name: F.col(name).cast("decimal(20,0)")
    scored = (
        kept.join(counts.select(F.col("codes").alias("left"), F.col("n").alias("l")), "left")
        .join(counts.select(F.col("codes").alias("right"), F.col("n").alias("r")), "right")
        .join(spelled, "codes")
        .join(totals, "lang")
        .select("lang", "phrase", "a", "l", "r", F.col("total").alias("n"), "cut", (1000 * exact("a") * exact("total")).alias("top"), (exact("l") * exact("r")).alias("bottom"))
        .withColumn("score", F.expr("top div bottom"))
    )
    lowest = F.min(F.struct("score", "cut", "a", "l", "r", "n")).alias("s")
    scored = scored.groupBy("lang", "phrase").agg(lowest).select("lang", "phrase", "s.*")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", rank).where(F.col("rank") <= k).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


#: The same phrases in SQL.
PHRASES_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, list_filter(string_split_regex(piece, '[ \t]+'), lambda w: w <> '') AS words
  FROM (SELECT lang, unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents)),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM pieces),
f AS MATERIALIZED (
  SELECT lang, words[i : i + size - 1] AS p, count(*) AS a FROM starts, range(1, 6) AS sizes(size)
  WHERE i + size - 1 <= len(words) GROUP BY ALL HAVING a >= 100),
n AS (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY 1),
c AS (SELECT * FROM f WHERE len(p) > 1),
inside AS (SELECT DISTINCT c.lang, c.p[i : j] AS p, c.a FROM c, range(1, 6) AS f(i), range(1, 6) AS t(j) WHERE i < j AND j <= len(c.p) AND j - i + 1 < len(c.p)),
cut AS (
  SELECT c.lang, c.p, c.a, x.a AS l, y.a AS r, n.n, k, CAST((1000::HUGEINT * c.a * n.n) // (x.a::HUGEINT * y.a) AS BIGINT) AS score
  FROM c JOIN range(1, 5) AS cuts(k) ON k < len(c.p) JOIN n USING (lang)
  JOIN f x ON x.lang = c.lang AND x.p = c.p[1 : k] JOIN f y ON y.lang = c.lang AND y.p = c.p[k + 1 : len(c.p)]
  WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE i.lang = c.lang AND i.p = c.p AND 100 * i.a >= 100 * c.a)
  QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(p, ' ')) AS rank, array_to_string(p, ' ') AS phrase, a, l, r, n, score
FROM cut QUALIFY rank <= 2000
"""

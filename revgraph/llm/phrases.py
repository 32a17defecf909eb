"""Fixed phrases of a language, counted with stripes.

A stripe belongs to a prefix of words and counts the words that follow it.
Every task makes stripes for its texts; stripes of one prefix are merged
element by element.  The stripes of the empty prefix count single words, those
of one word count pairs, and so on.  So one structure gives a phrase's count
(an entry), the number of all words (the sum of the empty prefix's stripe) and
the largest count of a longer phrase around it (the largest entries).

A phrase can only be frequent if the phrases without its last and without its
first word are.  These are kept as bits in a table of ``FILTER_BITS``, whatever
their number; a bit set by chance costs work but changes no count.  The stripes
of prefixes that hold at least ``HOT_SHARE`` of their level are merged in parts,
by the following word, so that they are spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revgraph.llm.storage import saved
from revgraph.llm.textarrays import mix, string_hashes, text_slices, word_spans
from revgraph.session import shuffle_partitions

FILTER_BITS = 1 << 27
HOT_SHARE = 0.002
STRIPE_PARTS = 16
ROW_ENTRIES = 300
# The more phrases make their stripes together, the fewer there are to merge.
LOT_PHRASES = 2_000_000
BATCH_ROWS = 10_000
LARGEST_NUMBER = 2**63 - 1
NO_LANG = "und"

_BREAKS = b".,;:!?\n\v\f\r"
_IS_BREAK = np.zeros(256, bool)
_IS_BREAK[list(_BREAKS)] = True
_IS_WORD = ~_IS_BREAK
_IS_WORD[list(b" \t")] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_PRIME = np.uint64(0x9E3779B97F4A7C15)

_STRIPES = "lang string, prefix string, part int, words string, counts array<long>"
_COUNTS = "lang string, phrase string, hash long, n long"


def _joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hash of a phrase from those of its prefix and its last word."""
    return mix(before * _PRIME + word)


def _slice_phrases(langs: pa.Array, data: np.ndarray, offsets: np.ndarray, length: int, frequent: np.ndarray | None) -> pa.Table:
    """``counts, lang`` and a column per word: the distinct phrases of ``length`` words in a slice of texts.

    Only those whose first and last ``length - 1`` words are among ``frequent``, if given.
    """
    is_word = _IS_WORD[data]
    starts, ends, first = word_spans(is_word, offsets)
    ends_in_words = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = pa.py_buffer(_LOWER[data][is_word])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(ends_in_words), letters])
    words = words.dictionary_encode()
    code, vocabulary = words.indices.to_numpy(), words.dictionary
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    piece = np.cumsum(_IS_BREAK[data], dtype=np.int32)[starts] + text if len(starts) else text
    langs = langs.dictionary_encode()
    lang = langs.indices.to_numpy()[text]

    last = length - 1
    n = max(len(code) - last, 0)
    inside = piece[:n] == piece[last : last + n]
    if frequent is not None:
        word_hash, hashes = string_hashes(vocabulary)[code], string_hashes(langs.dictionary)[lang]
        for k in range(last):
            hashes = _joined(hashes[: len(code) - k], word_hash[k:])
        place = hashes & np.uint64(FILTER_BITS - 1)
        known = (frequent[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
        inside = inside & (known[:n] & known[1 : n + 1]).astype(bool)
    heads = np.flatnonzero(inside)
    columns = [lang[heads], *(code[heads + k] for k in range(length))]
    at, counts = _added_up(_numbered(columns), np.ones(len(heads), np.int32))
    columns = [column[at] for column in columns]
    used = np.zeros(len(vocabulary), bool)
    used[np.concatenate(columns[1:])] = True
    vocabulary, renumbered = vocabulary.filter(pa.array(used)), np.cumsum(used, dtype=np.int32) - 1
    said = [pa.DictionaryArray.from_arrays(renumbered[column], vocabulary) for column in columns[1:]]
    language = pa.DictionaryArray.from_arrays(columns[0], langs.dictionary)
    return pa.table([pa.array(counts), language, *said], names=["counts", "lang", *(f"word{k}" for k in range(length))])


def _numbered(columns: list[np.ndarray]) -> np.ndarray:
    """One number for each distinct row of the columns, in the order of the rows.

    Columns are digits of the number.  Only where these would not fit are the
    rows so far sorted, to number them without gaps.
    """
    number, size = np.zeros(len(columns[0]), np.int64), 1
    for column in columns:
        base = int(column.max(initial=0)) + 1
        if size * base > LARGEST_NUMBER:
            number = np.unique(number, return_inverse=True)[1]
            size = int(number.max(initial=0)) + 1
        number = number * base + column
        size *= base
    return number


def _added_up(number: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one row of every number, in order of the numbers, and the sum of its counts."""
    order = np.argsort(number)
    begins = np.flatnonzero(np.diff(number[order], prepend=-1))
    return order[begins], np.add.reduceat(counts[order], begins, dtype=np.int64) if len(begins) else counts[:0].astype(np.int64)


def _stripes_of(phrases: list[pa.Table], hot: np.ndarray | None, parts: int) -> Iterator[pa.RecordBatch]:
    """The stripes of counted phrases, one of each prefix, cut in parts where ``hot`` or all."""
    lot = pa.concat_tables(phrases).unify_dictionaries().combine_chunks()
    phrases.clear()
    counts, *columns = (column.chunk(0) for column in lot.columns)
    codes = [column.indices.to_numpy() for column in columns]
    names = [column.dictionary for column in columns]
    at, counts = _added_up(_numbered(codes), counts.to_numpy())
    codes = [code[at] for code in codes]
    del lot, columns
    prefix, following = _numbered(codes[:-1]), codes[-1]
    part = ((string_hashes(names[-1]) >> np.uint64(40)) % np.uint64(parts)).astype(np.int32)[following]
    if hot is not None:
        hashes = string_hashes(names[0])[codes[0]]
        for name, code in zip(names[1:-1], codes[1:-1]):
            hashes = _joined(hashes, string_hashes(name)[code])
        part[~np.isin(hashes, hot)] = 0
    order = np.lexsort((part, prefix))
    prefix, part = prefix[order], part[order]
    new = np.ones(len(order), bool)
    new[1:] = (prefix[1:] != prefix[:-1]) | (part[1:] != part[:-1])
    begins = np.flatnonzero(new)
    run = np.arange(len(order)) - np.repeat(begins, np.diff(np.append(begins, len(order))))
    rows = np.flatnonzero(run % ROW_ENTRIES == 0)
    cuts = np.append(rows, len(order))
    for row in range(0, len(rows), BATCH_ROWS):
        cut = cuts[row : row + BATCH_ROWS + 1]
        heads, entries = order[cut[:-1]], order[cut[0] : cut[-1]]
        lists = pa.array(cut - cut[0], pa.int32())
        lang, *said = (name.take(pa.array(code[heads])).cast(pa.string()) for name, code in zip(names[:-1], codes[:-1]))
        words = names[-1].take(pa.array(following[entries])).cast(pa.string())
        yield pa.record_batch(
            [
                lang,
                pc.binary_join_element_wise(*said, " ") if said else pa.array([""] * len(heads), pa.string()),
                pa.array(part[cut[:-1]]),
                pc.binary_join(pa.ListArray.from_arrays(lists, words), " "),
                pa.ListArray.from_arrays(lists, pa.array(counts[entries])),
            ],
            names=["lang", "prefix", "part", "words", "counts"],
        )


def _stripes(
    batches: Iterator[pa.RecordBatch], length: int, frequent: np.ndarray | None, hot: np.ndarray | None, parts: int
) -> Iterator[pa.RecordBatch]:
    """The stripes of all prefixes of ``length - 1`` words in the texts of a task.

    Phrases are counted over many slices of text before they become stripes,
    so a prefix gives a row per ``LOT_PHRASES`` phrases and not one per slice.
    """
    lot: list[pa.Table] = []
    held = 0
    for batch in batches:
        for row, data, offsets in text_slices(batch.column("text")):
            langs = batch.column("lang").slice(row, len(offsets) - 1)
            lot.append(_slice_phrases(langs, data, offsets, length, frequent))
            held += len(lot[-1])
            if held >= LOT_PHRASES:
                yield from _stripes_of(lot, hot, parts)
                held = 0
    if held:
        yield from _stripes_of(lot, hot, parts)


def _merged(stripes: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Stripe rows added up: ``stripe, words, counts``, and the row at which each stripe starts."""
    new = np.ones(len(stripes), bool)
    for name in ("lang", "prefix", "part"):
        column = stripes.column(name).combine_chunks()
        same = pc.equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        new[1:] = same if name == "lang" else new[1:] & same
    new[1:] = ~new[1:]
    words = pc.split_pattern(stripes.column("words").combine_chunks(), " ")
    counts = stripes.column("counts").combine_chunks()
    stripe = np.repeat(np.cumsum(new) - 1, pc.list_value_length(words).to_numpy(zero_copy_only=False))
    entries = pa.table({"stripe": stripe, "words": words.flatten(), "counts": counts.flatten()})
    sums = entries.group_by(["stripe", "words"]).aggregate([("counts", "sum")])
    return sums.rename_columns(["stripe", "words", "counts"]), np.flatnonzero(new)


def _merge_stripes(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases with a count of ``least``, from stripe rows in order of their prefixes.

    The last stripe of a batch may go on in the next, so it is kept back as one row.
    For the empty prefix the sum of every stripe part is given too, with a NULL phrase.
    """
    def found(sums: pa.Table, heads: pa.Table) -> pa.RecordBatch:
        at = sums.column("stripe")
        total = sums.group_by("stripe").aggregate([("counts", "sum")])
        whole = heads.take(total.column("stripe"))
        is_empty = pc.equal(whole.column("prefix"), "")
        total, whole = total.filter(is_empty), whole.filter(is_empty)
        often = pc.greater_equal(sums.column("counts"), least)
        sums, heads = sums.filter(often), heads.take(at.filter(often))
        word = sums.column("words").combine_chunks()
        phrase = pc.utf8_ltrim(pc.binary_join_element_wise(heads.column("prefix").combine_chunks(), word, " "), " ")
        hashes = string_hashes(heads.column("lang").combine_chunks())
        said = pc.split_pattern(phrase, " ")
        for k in range(len(said[0]) if len(said) else 0):
            hashes = _joined(hashes, string_hashes(pc.list_element(said, k)))
        hashes = hashes.view(np.int64)
        return pa.record_batch(
            [
                pa.concat_arrays([heads.column("lang").combine_chunks(), whole.column("lang").combine_chunks()]),
                pa.concat_arrays([phrase, pa.nulls(len(whole), pa.string())]),
                pa.concat_arrays([pa.array(hashes), pa.nulls(len(whole), pa.int64())]),
                pa.concat_arrays([sums.column("counts").combine_chunks(), total.column("counts_sum").combine_chunks()]),
            ],
            names=["lang", "phrase", "hash", "n"],
        )

    kept: pa.Table | None = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        stripes = pa.Table.from_batches([batch])
        if kept is not None:
            stripes = pa.concat_tables([kept, stripes])
        sums, starts = _merged(stripes)
        heads = stripes.take(pa.array(starts))
        last = len(starts) - 1
        is_last = pc.equal(sums.column("stripe"), last)
        rest = sums.filter(is_last)
        kept = heads.slice(last).drop_columns(["words", "counts"])
        words, counts = (
            pa.ListArray.from_arrays(pa.array([0, len(rest)], pa.int32()), rest.column(c).combine_chunks())
            for c in ("words", "counts")
        )
        kept = kept.append_column("words", pc.binary_join(words, " ")).append_column("counts", counts)
        yield found(sums.filter(pc.invert(is_last)), heads)
    if kept is not None:
        yield found(*_of_one(kept))


def _of_one(stripes: pa.Table) -> tuple[pa.Table, pa.Table]:
    return _merged(stripes)[0], stripes


def frequent_phrases(docs: DataFrame, length: int, least: int, shorter: DataFrame | None) -> DataFrame:
    """``lang, phrase, hash, n``: phrases of ``length`` words that occur ``least`` times in ``docs(lang, text)``.

    ``shorter`` is the result for one word less, and None for single words.
    A row with a NULL phrase holds a part of a language's number of words.
    """
    spark = docs.sparkSession
    bits = hot = None
    if shorter is not None:
        counts = shorter.where(F.col("phrase").isNotNull())
        share = F.col("n") >= HOT_SHARE * counts.select(F.sum("n")).scalar()
        # At most 1 / HOT_SHARE of them.
        hot = np.array([row["hash"] for row in counts.where(share).collect()], np.int64).view(np.uint64)
        place = F.col("hash").bitwiseAND(FILTER_BITS - 1)
        block = F.shiftright(place, 15).alias("block")
        blocks = counts.groupBy(block).agg(F.bitmap_construct_agg(place.bitwiseAND(32767)).alias("bits"))
        table = np.zeros((FILTER_BITS >> 15, 4096), np.uint8)
        # At most FILTER_BITS / 32768 rows of 4096 bytes, whatever the number of phrases.
        for row in blocks.toLocalIterator():
            table[row["block"]] = np.frombuffer(row["bits"], np.uint8)
        bits = spark.sparkContext.broadcast(table.tobytes())
    parts = STRIPE_PARTS if length > 1 else max(256, 4 * shuffle_partitions(spark))

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = None if bits is None else np.frombuffer(bits.value, np.uint8)
        return _stripes(batches, length, frequent, hot, parts)

    made = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANG)).alias("lang"), "text")
    made = made.mapInArrow(stripes, _STRIPES)
    place = ["lang", "prefix", "part"]
    merged = made.repartition(*place).sortWithinPartitions(*place).mapInArrow(
        lambda batches: _merge_stripes(batches, least), _COUNTS
    )
    result = saved(merged, f"phrases-{length}")
    if bits is not None:
        bits.unpersist()
    return result


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of every language of ``docs(lang, text)`` whose words belong together most.

    Texts are cut into pieces at punctuation and line ends; A-Z counts as a-z.
    Phrases of 2 to ``longest`` words that occur at least ``least`` times are
    scored by ``floor(1000 * a * n / (l * r))`` at their weakest cut: ``a`` is
    the phrase's count, ``l`` and ``r`` those of its two parts, ``n`` that of
    all words of the language.  A phrase that only ever occurs inside a longer
    one is left out.  Returns ``lang, rank, phrase, a, l, r, n, score``.

    A NULL language is the language ``und``; a NULL or empty text has no
    words.  Repeated rows count each time.  An empty table gives no rows.
    """
    levels = [frequent_phrases(docs, 1, least, None)]
    for length in range(2, longest + 1):
        levels.append(frequent_phrases(docs, length, least, levels[-1]))
    words = levels[0].where(F.col("phrase").isNull()).groupBy("lang").agg(F.sum("n").alias("n"))

    def phrases(some: list[DataFrame]) -> DataFrame:
        rows = some[0]
        for level in some[1:]:
            rows = rows.unionByName(level)
        return rows.where(F.col("phrase").isNotNull()).select("lang", "phrase", F.col("n").alias("a"))

    found = phrases(levels[1:])
    if longest > 2:
        first, last = F.lit(r" [^ ]*\z"), F.lit(r"^[^ ]* ")
        inside = F.array(*(F.regexp_replace("phrase", cut, F.lit("")) for cut in (first, last)))
        around = phrases(levels[2:]).select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("around"))
        around = around.groupBy("lang", "phrase").agg(F.max("around").alias("around"))
        found = found.join(around, ["lang", "phrase"], "left").where("around is null or around < a")
    # Every part of a phrase is frequent too, so its count is among the
    # levels.  Spark splits the rows of a word that very many phrases share.
    words_of = found.withColumn("words", F.split("phrase", " "))
    cuts = words_of.select(
        "lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    )
    side = lambda left, start, size: F.struct(
        F.lit(left).alias("left"), F.array_join(F.slice("words", start, size), " ").alias("part")
    )
    sides = F.array(side(True, F.lit(1), F.col("k")), side(False, F.col("k") + 1, F.size("words")))
    wanted = cuts.select("lang", "phrase", "a", "k", F.inline(sides))
    counts = phrases(levels[:-1]).select("lang", F.col("phrase").alias("part"), F.col("a").alias("count"))
    counted = (
        wanted.join(counts, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("left"), F.col("count"))).alias("l"), F.max(F.when(~F.col("left"), F.col("count"))).alias("r"))
        .join(words, "lang")
    )
    # Decimal numbers of up to 38 digits hold both products exactly.
    score = F.expr("(cast(1000 * a as decimal(38, 0)) * n) div (cast(l as decimal(38, 0)) * r)")
    scored = counted.withColumn("score", score)
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    by_score = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    ranked = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")

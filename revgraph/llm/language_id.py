"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of up to ``ORDER`` characters: letters, lower-cased,
with one space for whatever lies between them.  A text goes to the language
under whose model its letters cost the fewest nats each.  How sure that is,
and which texts fit no language, is calibrated on texts of known language.

All counted n-grams make the models.  Their discounted shares and back-off
weights lie sorted by hash in files of the shared folder, one for each range of
hashes, which tasks open as they need them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revgraph.llm.shards import new_shard, open_shard
from revgraph.llm.storage import saved
from revgraph.llm.textarrays import mix
from revgraph.session import run_folder

ORDER = 4
DISCOUNT = 0.75
PART_ENTRIES = 1 << 17
SHARPNESSES = 2.0 ** np.arange(-10, 1)
# Costs are told apart to a thousandth of a nat when limits are set.
COST_STEPS = 1000
SLICE_CHARS = 1 << 20

_letters: list[np.ndarray] = []


def _is_letter() -> np.ndarray:
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    return _letters[0]


def letter_slices(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, characters, offsets)``: each text's letter runs, a space (0) before each, none for no letters."""
    row = 0
    while row < len(texts):
        part, size = [], 0
        while row + len(part) < len(texts) and size < SLICE_CHARS:
            part.append(" " + (texts[row + len(part)] or "").lower())
            size += len(part[-1])
        chars = np.frombuffer("".join(part).encode("utf-32-le", "replace"), "<u4")
        chars = np.where(_is_letter()[chars], chars, 0)
        lengths = np.array([len(t) for t in part])
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        # Of a run of spaces the last stays; one at the text's end leads nowhere.
        keep = chars > 0
        keep[:-1] |= keep[1:]
        keep[offsets[1:-1] - 1] &= chars[offsets[1:-1] - 1] > 0
        kept = np.concatenate(([0], np.cumsum(keep)))
        yield row, chars[keep], kept[offsets]
        row += len(part)


def gram_codes(chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each character the ``ORDER`` characters that end with it, 16 bits each; before a text lie spaces."""
    codes = np.zeros(len(chars), np.uint64)
    place = np.arange(len(chars)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(ORDER):
        before = np.zeros(len(chars), np.uint64)
        before[back:] = chars[: len(chars) - back] & 0xFFFF
        before[place < back] = 0
        codes |= before << np.uint64(16 * back)
    return codes


def gram_counts(docs: DataFrame) -> DataFrame:
    """``lang, gram, n``: how often each ``ORDER`` characters occur in all of ``docs(text, lang)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, langs = np.unique(np.array(batch.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            for row, chars, offsets in letter_slices(batch.column("text").to_pylist()):
                codes = gram_codes(chars, offsets)
                owner = np.repeat(langs[row : row + len(offsets) - 1], np.diff(offsets))
                for k, name in enumerate(names):
                    grams, n = np.unique(codes[owner == k], return_counts=True)
                    yield pa.record_batch(
                        [pa.array([name] * len(grams), pa.string()), pa.array(grams.view(np.int64)), pa.array(n)],
                        names=["lang", "gram", "n"],
                    )

    rows = docs.select("text", "lang").where("text is not null and lang is not null")
    counts = rows.mapInArrow(count, "lang string, gram long, n long")
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _hashed(codes: np.ndarray, order: int, skip: int = 0) -> np.ndarray:
    """Hashes of the ``order`` characters before the last ``skip``, the order being part of them."""
    part = codes >> np.uint64(16 * skip)
    if order < 4:
        part = part & np.uint64((1 << (16 * order)) - 1)
    return mix(part + np.uint64(order * 0x9E3779B97F4A7C15 % 2**64))


#: One entry of a model file: the value that a language has for an n-gram or a context.
_ENTRY = np.dtype([("hash", "<u8"), ("lang", "<i4"), ("value", "<f4")])


@lru_cache(maxsize=64)
def _entries_at(location: str) -> np.ndarray:
    with open_shard(location) as file:
        return np.frombuffer(file.read(), _ENTRY)


@dataclass
class LanguageModels:
    """Shares of n-grams and back-off weights of contexts, by language.

    ``parts`` holds entries sorted by hash, or where their file is; a hash's
    first ``part_bits`` bits number its part.  A context's hash is inverted.
    """

    languages: list[str]
    parts: dict[int, np.ndarray | str] = field(default_factory=dict)
    part_bits: int = 0
    characters: int = 1
    sharpness: float = 0.1
    limits: np.ndarray | None = None

    @classmethod
    def fitted(cls, languages: list[str], lang: np.ndarray, codes: np.ndarray, n: np.ndarray) -> LanguageModels:
        """Kneser-Ney models from counts ``n`` of ``ORDER``-character ``codes`` of languages ``lang``, all in memory."""
        model = cls(languages)
        model.characters = len(np.unique(codes & np.uint64(0xFFFF))) + 1
        found = []
        for k in range(len(languages)):
            own, count = codes[lang == k], n[lang == k].astype(float)
            for order in range(ORDER, 0, -1):
                if order < ORDER:
                    # Lower orders count the different characters seen before, not occurrences.
                    own, count = np.unique(own & np.uint64((1 << (16 * order)) - 1), return_counts=True)
                heads, at = np.unique(own >> np.uint64(16), return_inverse=True)
                total, kinds = np.bincount(at, count), np.bincount(at)
                found.append(_entries(_hashed(own, order), k, np.maximum(count - DISCOUNT, 0) / total[at]))
                found.append(_entries(~_hashed(heads, order - 1), k, DISCOUNT * kinds / total))
        model.parts[0] = np.sort(np.concatenate(found), order="hash")
        return model

    def costs(self, codes: np.ndarray) -> np.ndarray:
        """Nats of the last character of each code under each language."""
        chance = np.full((len(codes), len(self.languages)), 1 / self.characters)
        for order in range(1, ORDER + 1):
            chance *= self._found(~_hashed(codes, order - 1, 1), 1.0)
            chance += self._found(_hashed(codes, order), 0.0)
        return -np.log(chance)

    def _found(self, wanted: np.ndarray, missing: float) -> np.ndarray:
        """Each language's value for each hash."""
        hashes, back = np.unique(wanted, return_inverse=True)
        table = np.full((len(hashes), len(self.languages)), missing)
        bounds = np.searchsorted(_part_of(hashes, self.part_bits), np.arange((1 << self.part_bits) + 1))
        for part, place in self.parts.items():
            own = hashes[bounds[part] : bounds[part + 1]]
            if len(own):
                entries = _entries_at(place) if isinstance(place, str) else place
                keys = np.ascontiguousarray(entries["hash"])
                start, end = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
                count = end - start
                row = np.repeat(np.arange(len(own)), count)
                at = np.arange(len(row)) + np.repeat(start - np.cumsum(count) + count, count)
                table[bounds[part] + row, entries["lang"][at]] = entries["value"][at]
        return table[back]

    def entropies(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Nats per character of each text under each language; NaN for a text without letters."""
        codes, at = np.unique(gram_codes(chars, offsets), return_inverse=True)
        costs, size = self.costs(codes), np.diff(offsets)
        sums = np.empty((len(size), len(self.languages)))
        owner = np.repeat(np.arange(len(size)), size)
        for k in range(len(self.languages)):
            sums[:, k] = np.bincount(owner, costs[:, k][at], minlength=len(size))
        with np.errstate(invalid="ignore", divide="ignore"):
            return sums / size[:, None]

    def chances(self, entropies: np.ndarray, sizes: np.ndarray, sharpness: float | None = None) -> np.ndarray:
        """How likely each language is, from cost differences over the whole text."""
        worse = (entropies - entropies.min(axis=1, keepdims=True)) * sizes[:, None]
        likely = np.exp(-np.minimum(worse * (sharpness or self.sharpness), 700))
        return likely / likely.sum(axis=1, keepdims=True)


def _entries(hashes: np.ndarray, lang: np.ndarray | int, value: np.ndarray) -> np.ndarray:
    entries = np.empty(len(hashes), _ENTRY)
    entries["hash"], entries["lang"], entries["value"] = hashes, lang, value
    return entries


def _part_of(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(hashes), np.int64)


def _weights(counts: DataFrame) -> DataFrame:
    """``lang, level, code, value``: shares of n-grams by order, and back-off weights of contexts at 8 plus their order."""
    found, level = None, counts.select("lang", "gram", F.col("n").cast("double").alias("n"))
    for order in range(ORDER, 0, -1):
        if order < ORDER:
            # Lower orders count the different characters seen before, not occurrences.
            shorter = F.col("gram").bitwiseAND(F.lit((1 << (16 * order)) - 1))
            level = level.groupBy("lang", shorter.alias("gram")).agg(F.count("*").cast("double").alias("n"))
        headed = level.withColumn("head", F.shiftrightunsigned("gram", 16))
        heads = headed.groupBy("lang", "head").agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
        share = F.greatest(F.col("n") - DISCOUNT, F.lit(0.0)) / F.col("total")
        grams = headed.join(heads, ["lang", "head"]).select("lang", F.lit(order).alias("level"), F.col("gram").alias("code"), share.alias("value"))
        weight = F.col("kinds") * DISCOUNT / F.col("total")
        contexts = heads.select("lang", F.lit(7 + order).alias("level"), F.col("head").alias("code"), weight.alias("value"))
        both = grams.unionAll(contexts)
        found = both if found is None else found.unionAll(both)
    return found


def saved_models(counts: DataFrame) -> LanguageModels:
    """Kneser-Ney models from all of ``counts(lang, gram, n)``, written by tasks to the shared folder."""
    languages = sorted(r["lang"] for r in counts.select("lang").distinct().collect())
    model = LanguageModels(languages)
    if not languages:
        return model
    last = F.col("gram").bitwiseAND(F.lit(0xFFFF))
    size = counts.select(last.alias("last")).groupBy("last").count().agg(F.count("*").alias("kinds"), F.sum("count").alias("n")).first()
    model.characters = size["kinds"] + 1
    # Lower orders and contexts are at most seven times as many again.
    model.part_bits = bits = (8 * size["n"] // PART_ENTRIES).bit_length()
    folder = run_folder(counts.sparkSession, "language-models")
    number = {name: k for k, name in enumerate(languages)}

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            lang = np.array([number[x] for x in names.dictionary.to_pylist()], np.int32)[names.indices.to_numpy()]
            level, codes = batch.column("level").to_numpy(), batch.column("code").to_numpy().view(np.uint64)
            hashes = np.zeros(len(codes), np.uint64)
            for k in np.unique(level):
                own = _hashed(codes[level == k], int(k) % 8)
                hashes[level == k] = ~own if k >= 8 else own
            yield pa.record_batch(
                [pa.array(_part_of(hashes, bits)), pa.array(hashes.view(np.int64)), pa.array(lang), batch.column("value")],
                names=["part", "hash", "lang", "value"],
            )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def written(part: int, rows: list[np.ndarray]) -> pa.RecordBatch:
            with new_shard(folder, ".grams") as (location, out):
                out.write(np.sort(np.concatenate(rows), order="hash").tobytes())
            return pa.record_batch([pa.array([part], pa.int64()), pa.array([location])], names=["part", "location"])

        current, rows = -1, []
        for batch in batches:
            parts = batch.column("part").to_numpy()
            hashes, lang, value = (batch.column(c).to_numpy() for c in ("hash", "lang", "value"))
            entries = _entries(hashes.view(np.uint64), lang, value)
            for part in np.unique(parts).tolist():
                if part != current and rows:
                    yield written(current, rows)
                    rows = []
                current = part
                rows.append(entries[parts == part])
        if rows:
            yield written(current, rows)

    entries = _weights(counts).mapInArrow(hashed, "part long, hash long, lang int, value double")
    files = entries.repartition("part").sortWithinPartitions("part").mapInArrow(write, "part long, location string")
    model.parts = {r["part"]: r["location"] for r in files.collect()}
    return model


def trained_languages(docs: DataFrame) -> LanguageModels:
    """Models of every language in ``docs(text, lang)``, counted over all its text.

    All these texts calibrate them, too, each text once.  Every text falls in
    one of two halves by its hash and is measured by models of the other half,
    which have not counted it, as texts to come are.  Rows without a text or a
    language teach nothing.
    """
    known = docs.select("text", "lang", F.xxhash64("text").alias("place")).where("text is not null and lang is not null")
    halves = [known.where(F.pmod("place", F.lit(2)) == k) for k in (0, 1)]
    grams = [saved(gram_counts(half), f"gram-counts-{k}") for k, half in enumerate(halves)]
    counts = grams[0].unionByName(grams[1]).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    model = saved_models(saved(counts, "gram-counts"))
    unaware = [saved_models(grams[1]), saved_models(grams[0])]
    measured = [_own_costs(half, other) for half, other in zip(halves, unaware) if other.languages]
    if len(measured) == 2:
        _calibrate(model, measured[0].unionByName(measured[1]))
    return model


def _own_costs(docs: DataFrame, model: LanguageModels) -> DataFrame:
    """``place, lang, cost, losses``: each text's cost per character under its own language, in steps.

    ``losses`` are the millionths of a nat by which its language surprises at each of ``SHARPNESSES``.
    """
    plain = LanguageModels(model.languages)
    number = {name: k for k, name in enumerate(model.languages)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right = np.arange(batch.num_rows), np.array([number[x] for x in batch.column("lang").to_pylist()], int)
            entropies = batch.column("entropies").flatten().to_numpy().reshape(batch.num_rows, len(number))
            sizes = batch.column("n_letters").to_numpy()
            chances = np.stack([plain.chances(entropies, sizes, s)[right] for s in SHARPNESSES], axis=1)
            # Whole numbers add up to the same sum in any order.
            losses = np.rint(-1e6 * np.log(np.maximum(chances, 1e-9))).astype(np.int64)
            cost = np.ceil(COST_STEPS * entropies[right]).astype(np.int64)
            yield pa.record_batch(
                [batch.column("place"), batch.column("lang"), pa.array(cost), pa.array(list(losses), pa.list_(pa.int64()))],
                names=["place", "lang", "cost", "losses"],
            )

    found = _entropies(docs.where(F.col("lang").isin(model.languages)), model, ["place", "lang"]).where("n_letters > 0")
    return found.mapInArrow(compare, "place long, lang string, cost long, losses array<long>")


def _calibrate(model: LanguageModels, costs: DataFrame) -> None:
    """Set the sharpness that makes chances honest, and the cost that few texts of a language exceed."""
    names = [f"loss{i}" for i in range(len(SHARPNESSES))]
    sums = [F.sum(F.get("losses", F.lit(i))).alias(name) for i, name in enumerate(names)]
    once = costs.dropDuplicates(["place", "lang"])
    by_cost = saved(once.groupBy("lang", "cost").agg(F.count("*").alias("n"), *sums), "language-costs")
    losses = by_cost.agg(*(F.sum(name) for name in names)).first()
    if losses[0] is None:
        return
    model.sharpness = float(SHARPNESSES[int(np.argmin(losses))])
    of_lang = Window.partitionBy("lang")
    share = F.sum("n").over(of_lang.orderBy("cost")) / F.sum("n").over(of_lang)
    limits = by_cost.select("lang", "cost", share.alias("share")).where("share >= 0.995").groupBy("lang").agg(F.min("cost"))
    limit = {lang: 1.1 * cost / COST_STEPS for lang, cost in limits.collect()}
    model.limits = np.array([limit.get(x, np.inf) for x in model.languages])


def _entropies(docs: DataFrame, model: LanguageModels, carry: Sequence[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [f"carry{i}" for i in range(len(carry))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chars, offsets in letter_slices(batch.column("measured_text").to_pylist()):
                size = np.diff(offsets)
                own = [batch.column(c).slice(row, len(size)) for c in names]
                costs = pa.array(list(shared.value.entropies(chars, offsets)), pa.list_(pa.float64()))
                yield pa.record_batch([*own, pa.array(size), costs], names=[*names, "n_letters", "entropies"])

    rows = docs.select(*(F.col(c).alias(a) for c, a in zip(carry, names)), F.col("text").alias("measured_text"))
    types = "".join(f"{a} {docs.schema[c].dataType.simpleString()}, " for c, a in zip(carry, names))
    found = rows.mapInArrow(measure, f"{types}n_letters long, entropies array<double>")
    return found.select(*(F.col(a).alias(c) for c, a in zip(carry, names)), "n_letters", "entropies")


def identified_languages(docs: DataFrame, model: LanguageModels, carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``carry`` columns of every row of ``docs(text, ...)`` with its language by its whole text.

    ``lang_pred`` is the language with the lowest cost per character, ``score``
    its calibrated chance among the languages, and ``rejected`` says that the
    text costs more than texts of that language do.  A text that is NULL or
    has no letter is ``und`` with score 0 and rejected; so is every text when
    the model knows no language.
    """
    if not model.languages:
        return docs.select(*carry, F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    costs = F.col("entropies")
    best = F.array_min(costs)
    at = F.array_position(costs, best).cast("int")
    worse = F.transform(costs, lambda x: F.exp(-(x - best) * F.col("n_letters") * model.sharpness))
    total = F.aggregate(worse, F.lit(0.0), lambda a, x: a + x)
    limits = model.limits if model.limits is not None else np.full(len(model.languages), np.inf)
    pick = lambda values, i: F.element_at(F.array(*(F.lit(v) for v in values)), i)
    found = F.col("n_letters") > 0
    return _entropies(docs, model, carry).select(
        *carry,
        F.when(found, pick(model.languages, at)).otherwise("und").alias("lang_pred"),
        F.when(found, 1 / total).otherwise(0.0).alias("score"),
        F.when(found, best > pick(limits.tolist(), at)).otherwise(True).alias("rejected"),
    )


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether an id's text falls in the given fold by its CRC-32."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(folds)) == fold, F.lit(False))

"""Phrases whose words belong together, by dynamic itemset counting.

The corpus is a ring of shards that are scanned in turn.  Words are counted
from the first scan on.  A longer phrase is activated once both phrases that
are one word shorter have reached the threshold, wherever in the ring the
scan then stands, and is counted until it has met every shard once.  So
different lengths are counted in the same scans, counts are exact, and
phrases with a rare part are never counted at all.

Which phrases have reached the threshold, and when, is kept in a table of
fixed size, indexed by a part of the phrase's key, so it can be sent to all
tasks for a corpus of any size.  Phrases that share an entry are only
activated too early or needlessly; their counts stay exact.  A key combines
64-bit hashes of the words and their language so that it gives the key of the
remaining words when the first one is taken away.  Phrases are counted and
ranked by key; only the best get their texts, in a last scan.

Most phrases that tasks have counted are rare.  So before counts are added up
over all tasks, a first pass moves four bytes of each and marks what may have
reached the threshold in another table of fixed size.  Only marked phrases are
moved in full; those that share an entry are moved needlessly, but none that
is frequent is left out.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stayflow.llm.arrow_text import byte_table, mix, run_hashes, runs, text_blocks
from stayflow.llm.rows import broadcast_if_short
from stayflow.session import delete_own_folder, persist_shared, scratch_dir

SHARDS = 4
LONGEST = 3
THRESHOLD = 10
#: A phrase goes if a longer one has at least this percentage of its occurrences.
COVERED_PERCENT = 50
BEST = 2000
UNKNOWN_LANGUAGE = "und"

SLOT_BITS = 23
NEVER = 255
#: Phrases that a task holds before it adds them up.
HELD = 2_000_000
#: The table of phrases that may be frequent has 2**MARK_BITS entries of one bit, 16 MB, in 2**PART_BITS parts.
MARK_BITS = 27
PART_BITS = 10
#: Counts that a task holds before it deals them to the parts.
DEAL_AT = 1_000_000
#: Tasks that add up the counts of phrases that may be frequent: a phrase is moved once for each.
TASKS_PER_CORE = 2
#: Most phrases are stored as two of some 100,000 words each, which a dictionary of this size holds.
DICTIONARY_BYTES = 16 << 20
#: Parts in which a language's phrases are ranked first.
RANKING_PARTS = 64
_BITMAP_BITS = 32_768  # of Spark's bitmap functions

_PIECE_ENDS = byte_table(b".,;:!?\n\v\f\r")
_WORDS = ~(_PIECE_ENDS | byte_table(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Phrases:
    """The words of a block of texts and the keys of the phrases that begin with each of them."""
    words: pa.LargeBinaryArray
    text: np.ndarray                 # of each word
    keys: dict[int, np.ndarray]      # by length; a phrase of n words has the one that its first word begins
    whole: dict[int, np.ndarray]     # whether that many words stand in one piece of text


def _turned(keys: np.ndarray, times: int = 1) -> np.ndarray:
    bits = 21 * times % 64
    return keys << np.uint64(bits) | keys >> np.uint64(64 - bits) if bits else keys


def _phrases(data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, longest: int) -> Phrases:
    data = _LOWER[data]
    starts, ends, bounds = runs(data, offsets, _WORDS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    keys = {1: mix(run_hashes(data, starts, ends) + languages[text])}
    cuts = np.concatenate([[0], np.cumsum(_PIECE_ENDS[data])])
    linked = (text[1:] == text[:-1]) & (cuts[starts[1:]] == cuts[ends[:-1]])
    whole = {1: np.ones(len(starts), bool)}
    for n in range(2, longest + 1):
        size = max(0, len(starts) - n + 1)
        keys[n] = _turned(keys[n - 1][:size]) ^ keys[1][n - 1:]
        whole[n] = whole[n - 1][:size] & linked[n - 2:]
    letters = data[_WORDS[data]]
    ends_of = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(ends_of), pa.py_buffer(letters)])
    return Phrases(words, text, keys, whole)


def _slots(keys: np.ndarray) -> np.ndarray:
    return keys >> np.uint64(64 - SLOT_BITS)


def _scan(shard: DataFrame, step: int, cycle: int, reached, longest: int) -> DataFrame:
    """Counts of the phrases that are active at this step (length, rest, first, count), added up within each task.

    `first` is the key of a phrase's first word, and of a word's language;
    `rest` is what the key has besides (see `_with_keys`).
    Length 0 stands for all words of a language.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {n: [] for n in range(longest + 1)}
        table = reached.value

        def added_up() -> Iterator[pa.RecordBatch]:
            for n, parts in held.items():
                if parts:
                    keys, firsts = (np.concatenate(column) for column in zip(*parts))
                    found, place, count = np.unique(keys, return_index=True, return_counts=True)
                    first = firsts[place]
                    rest = found ^ _turned(first, max(0, n - 1))
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), n, np.int32)), pa.array(rest.view(np.int64)), pa.array(first.view(np.int64)), pa.array(count)],
                                                     ["length", "rest", "first", "count"])
                    parts.clear()

        size = 0
        for rows, data, offsets in text_blocks(batches):
            languages = rows.column("language").to_numpy().view(np.uint64)
            phrases = _phrases(data, offsets, languages, longest)
            if step < cycle:
                held[0].append((languages[phrases.text],) * 2)
                held[1].append((phrases.keys[1], languages[phrases.text]))
            for n in range(2, longest + 1):
                parts = table[n - 1][_slots(phrases.keys[n - 1])].astype(np.int16)
                since = np.maximum(parts[:-1], parts[1:]) + 1
                active = phrases.whole[n] & (since <= step) & (step < since + cycle)
                held[n].append((phrases.keys[n][active], phrases.keys[1][:len(active)][active]))
            size += sum(len(parts[-1][0]) for parts in held.values() if parts)
            if size > HELD:
                yield from added_up()
                size = 0
        yield from added_up()

    return shard.mapInArrow(run, "length int, rest bigint, first bigint, count bigint")


def _with_keys(counts: DataFrame, longest: int) -> DataFrame:
    """Counts as `_scan` gives them, with keys."""
    turned = F.col("first")
    for n in range(2, longest + 1):
        turned = F.when(F.col("length") == n, _turned_column(F.col("first"), n - 1)).otherwise(turned)
    return counts.withColumn("key", turned.bitwiseXOR(F.col("rest"))).drop("rest")


def _dealt(batches: Iterable[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """From rows (key, count), rows (part, counts): the first bits of keys, and for all that begin with them the next 24 bits and a count of up to `most`.

    The four bytes of each lie apart, since only two of them are hard to compress.
    """
    held, size = [], 0

    def parts() -> pa.RecordBatch:
        ordered = np.concatenate(held)
        held.clear()
        ordered.sort()
        first = np.searchsorted(ordered, np.arange(1, 1 << PART_BITS, dtype=np.uint64) << np.uint64(32))
        dealt = {part: x.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes() for part, x in enumerate(np.split(ordered, first)) if len(x)}
        return pa.RecordBatch.from_arrays([pa.array(list(dealt), pa.int32()), pa.array(list(dealt.values()), pa.binary())], ["part", "counts"])

    for batch in batches:
        keys, counts = batch.column("key").to_numpy().view(np.uint64), batch.column("count").to_numpy()
        held.append(keys >> np.uint64(40 - PART_BITS) << np.uint64(8) | np.minimum(counts, most).astype(np.uint64))
        size += len(keys)
        if size > DEAL_AT:
            yield parts()
            size = 0
    if held:
        yield parts()


def _part_marks(batches: Iterable[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """From rows (part, counts) sorted by part, each part's marks of what comes to `least`."""
    part, held = None, []

    def marks() -> pa.RecordBatch:
        ordered = np.concatenate([np.frombuffer(x, np.uint8).reshape(4, -1).T.copy().view("<u4").ravel() for x in held])
        ordered.sort()
        values = ordered >> np.uint32(8)
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        sums = np.add.reduceat(ordered & np.uint32(255), starts, dtype=np.int64)
        table = np.zeros(1 << (MARK_BITS - PART_BITS), bool)
        table[values[starts[sums >= least]] >> np.uint32(24 - MARK_BITS + PART_BITS)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([np.packbits(table).tobytes()], pa.binary())], ["part", "marks"])

    for batch in batches:
        for row in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
            if row[0] != part and held:
                yield marks()
                held = []
            part = row[0]
            held.append(row[1])
    if held:
        yield marks()


def _maybe_frequent(counts: DataFrame, threshold: int) -> DataFrame:
    """The rows (key, first, count) of all phrases with at least `threshold` occurrences, and of few others.

    They come in few partitions, so that most counts of a phrase are added up before a shuffle.
    """
    least = min(threshold, 255)
    parts = counts.select("key", "count").mapInArrow(lambda batches: _dealt(batches, least), "part int, counts binary")
    found = parts.repartition("part").sortWithinPartitions("part").mapInArrow(lambda batches: _part_marks(batches, least), "part int, marks binary").toArrow()
    table = np.zeros((1 << PART_BITS, 1 << (MARK_BITS - PART_BITS - 3)), np.uint8)
    for part, marks in zip(found.column("part").to_pylist(), found.column("marks")):
        table[part] = np.frombuffer(marks.as_buffer(), np.uint8)
    marked = counts.sparkSession.sparkContext.broadcast(table.ravel())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry = batch.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - MARK_BITS)
            yield batch.filter(pa.array((marked.value[entry >> np.uint64(3)] << (entry & np.uint64(7)).astype(np.uint8) & 128) > 0))

    few = TASKS_PER_CORE * counts.sparkSession.sparkContext.defaultParallelism
    return counts.select("key", "first", "count").coalesce(few).mapInArrow(run, "key bigint, first bigint, count bigint")


def _marked(phrases: DataFrame, longest: int) -> np.ndarray:
    """For each length, which entries of the table belong to a phrase in `phrases` (length, key).

    They come as bitmaps, whose size does not depend on the number of phrases.
    """
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS) + 1
    maps = phrases.groupBy("length", F.bitmap_bucket_number(slot).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect()
    marks = np.zeros((longest + 1, 1 << SLOT_BITS), bool)
    for row in maps:
        start = (row.part - 1) * _BITMAP_BITS
        marks[row.length, start:start + _BITMAP_BITS] = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
    return marks


def count_phrases(shards: list[DataFrame], threshold: int = THRESHOLD, longest: int = LONGEST) -> DataFrame:
    """Exact counts (length, key, first, count) of all phrases with at least `threshold` occurrences, and of all words by language (length 0).

    A phrase is known to have reached the threshold when a task has met it
    that often, or else when all shards have been counted.
    """
    spark, cycle = shards[0].sparkSession, len(shards)
    reached = np.full((longest + 1, 1 << SLOT_BITS), NEVER, np.uint8)
    frequent = []
    with scratch_dir(spark, "phrase-counts") as folder:
        for step in range(longest * cycle):
            table = spark.sparkContext.broadcast(reached)
            _scan(shards[step % cycle], step, cycle, table, longest).write.partitionBy("length").option("parquet.dictionary.page.size", DICTIONARY_BYTES).parquet(f"{folder}/step={step}")
            table.destroy()
            counted = _with_keys(spark.read.schema("rest bigint, first bigint, count bigint, step int, length int").parquet(folder), longest)
            known = counted.where((F.col("step") == step) & (F.col("count") >= threshold) & F.col("length").between(1, longest - 1))
            length, rest = divmod(step + 1, cycle)
            if not rest:  # phrases of this length, and of no greater one, have now met every shard
                complete = _maybe_frequent(counted.where(F.col("length") == length), threshold).withColumn("length", F.lit(length))
                if length == 1:
                    complete = complete.unionByName(counted.where("length = 0").select(*complete.columns))
                whole = persist_shared(complete.groupBy("length", "key").agg(F.min("first").alias("first"), F.sum("count").alias("count")).where((F.col("count") >= threshold) | (F.col("length") == 0)))
                frequent.append(whole)
                known = known.select("length", "key").unionByName(whole.where("length > 0").select("length", "key"))
            if step + 1 < longest * cycle:
                reached[_marked(known, longest) & (reached == NEVER)] = step
            if not rest:  # the parts of these counts are not read again
                for n in (0, 1) if length == 1 else (length,):
                    for past in range(step + 1):
                        delete_own_folder(spark, f"{folder}/step={past}/length={n}")
    counts = frequent[0]
    for more in frequent[1:]:
        counts = counts.unionByName(more)
    return counts


def _named(texts: DataFrame, wanted, longest: int) -> DataFrame:
    """Language and words of the phrases marked in `wanted`, once for each task that has them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, seen = wanted.value, {n: np.zeros(0, np.uint64) for n in range(2, longest + 1)}
        for rows, data, offsets in text_blocks(batches):
            phrases = _phrases(data, offsets, rows.column("language").to_numpy().view(np.uint64), longest)
            for n in seen:
                keys = phrases.keys[n]
                places = np.flatnonzero(phrases.whole[n] & marks[n][_slots(keys)])
                new, first = np.unique(keys[places], return_index=True)
                fresh = ~np.isin(new, seen[n], assume_unique=True)
                places = places[first[fresh]]
                seen[n] = np.concatenate([seen[n] if len(seen[n]) < HELD else seen[n][:0], new[fresh]])
                words = [phrases.words.take(pa.array(places + i)) for i in range(n)]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(places), n, np.int32)), pa.array(keys[places].view(np.int64)), rows.column("lang").take(pa.array(phrases.text[places])),
                    pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.large_binary())).cast(pa.large_string()).cast(pa.string())], ["length", "key", "lang", "phrase"])

    return texts.mapInArrow(run, "length int, key bigint, lang string, phrase string")


def _turned_column(key: Column, times: int) -> Column:
    bits = 21 * times % 64
    return F.shiftleft(key, bits).bitwiseOR(F.shiftrightunsigned(key, 64 - bits)) if bits else key


def _key(words: list[Column]) -> Column:
    """The key of a phrase from those of its words."""
    key = words[0]
    for word in words[1:]:
        key = _turned_column(key, 1).bitwiseXOR(word)
    return key


def _with_words(counts: DataFrame, longest: int) -> DataFrame:
    """Phrases (length, key, a, words) with the keys of their words."""
    found = None
    for n in range(2, longest + 1):
        rows = counts.where(F.col("length") == n).select("length", "key", F.col("count").alias("a"), F.col("first").alias("w0"),
                                                        F.col("key").bitwiseXOR(_turned_column(F.col("first"), n - 1)).alias("rest"))
        for m in range(n - 1, 1, -1):  # the words after the first are a phrase that is frequent, too
            rest = counts.where(F.col("length") == m).select(F.col("key").alias("rest"), F.col("first").alias(f"w{n - m}"))
            rows = rows.join(rest, "rest").withColumn("rest", F.col("rest").bitwiseXOR(_turned_column(F.col(f"w{n - m}"), m - 1)))
        rows = rows.select("length", "key", "a", F.array(*[f"w{i}" for i in range(n - 1)], "rest").alias("words"))
        found = rows if found is None else found.unionByName(rows)
    return found


def _scored(phrases: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """Each phrase with its language and the weakest of its cuts: l, r and score.

    Both parts of a pair are words, of which there are few enough to be sent to all tasks in most corpora.
    """
    known = {n: broadcast_if_short(counts.where(F.col("length") == n).select("key", "count", "first")) for n in range(1, longest)}
    found = None
    for n in range(2, longest + 1):
        words = [F.col("words")[i] for i in range(n)]
        rows = phrases.where(F.col("length") == n).withColumn("start", words[0]).join(known[1].select(F.col("key").alias("start"), F.col("first").alias("language")), "start")
        cuts = []
        for k in range(1, n):
            for side, part in (("l", words[:k]), ("r", words[k:])):
                rows = rows.withColumn("part", _key(part)).join(known[len(part)].select(F.col("key").alias("part"), F.col("count").alias(f"{side}{k}")), "part").drop("part")
            a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", f"l{k}", f"r{k}"))  # the products may have more than 64 bits
            rows = rows.withColumn("above", a * a * 1_000_000).withColumn("below", l * r).withColumn(f"score{k}", F.expr("above div below"))
            cuts.append(F.struct(F.col(f"score{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        rows = rows.withColumn("cut", F.array_min(F.array(*cuts))).select("length", "key", "language", "a", "cut.l", "cut.r", "cut.score")
        found = rows if found is None else found.unionByName(rows)
    return found


def _leading(phrases: DataFrame, best: int) -> DataFrame:
    """Each language's first `best` phrases and all that tie with the last of them.

    They are ranked in parts first, so that no task sorts a whole language.
    """
    order = [F.desc("score"), F.desc("a")]
    for keys in (["language", F.pmod("key", F.lit(RANKING_PARTS))], ["language"]):
        phrases = phrases.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= best)
    return phrases.drop("rank")


def find_collocations(shards: list[DataFrame], threshold: int = THRESHOLD, longest: int = LONGEST, covered_percent: int = COVERED_PERCENT, best: int = BEST,
                      text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The `best` phrases of 2 to `longest` words of each language, strongest first.

    `shards` are parts of one corpus.  Words are runs without blanks and tabs
    in lower case (A to Z); phrases don't reach over punctuation or line
    breaks.  A phrase with `a` occurrences is cut into two parts with `l` and
    `r`; its score is the smallest a·a/(l·r) of all cuts, in millionths.  `n`
    counts the language's words.  A phrase of which a longer one has
    `covered_percent` of the occurrences is left out.  NULL texts have no
    words, texts without a language share `und`, and repeated rows count each
    time.  Fewer than `threshold` occurrences are no phrase, so an empty
    corpus has no rows.
    """
    language = F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE))
    texts = [s.select(F.col(text_col).alias("text"), language.alias("lang"), F.xxhash64(language).alias("language")) for s in shards]
    counts = count_phrases([t.select("text", "language") for t in texts], threshold, longest)
    phrases = persist_shared(_with_words(counts, longest))
    longer = None
    for n in range(3, longest + 1):
        words = [F.col("words")[i] for i in range(n)]
        shorter = phrases.where(F.col("length") == n).select("a", F.explode(F.array(_key(words[:-1]), _key(words[1:]))).alias("key"))
        longer = shorter if longer is None else longer.unionByName(shorter)
    kept = phrases
    if longer is not None:
        covered = phrases.select("key", "a").join(longer.groupBy("key").agg(F.max("a").alias("longer")), "key").where(100 * F.col("longer") >= covered_percent * F.col("a"))
        kept = phrases.join(broadcast_if_short(persist_shared(covered.select("key"))), "key", "left_anti")
    leading = persist_shared(_leading(_scored(kept, counts, longest), best))
    corpus = texts[0]
    for more in texts[1:]:
        corpus = corpus.unionByName(more)
    wanted = corpus.sparkSession.sparkContext.broadcast(_marked(leading.select("length", "key"), longest))
    names = _named(corpus, wanted, longest).dropDuplicates(["length", "key"])
    place = F.row_number().over(Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), F.asc("phrase")))
    ranked = leading.join(names, ["length", "key"]).withColumn("rank", place.cast("bigint")).where(F.col("rank") <= best)
    words = counts.where("length = 0").select(F.col("key").alias("language"), F.col("count").alias("n"))
    return ranked.join(words, "language").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def table_shards(spark: SparkSession, path: str, most: int = SHARDS) -> list[DataFrame]:
    """A Parquet table in up to `most` parts of whole files."""
    table = spark.read.parquet(path)
    files = sorted(table.inputFiles())
    count = max(1, min(most, len(files)))
    return [spark.read.schema(table.schema).parquet(*files[i::count]) if files else table for i in range(count)]


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of the `documents` table."""
    return find_collocations(table_shards(spark, f"{data_dir}/documents.parquet"))

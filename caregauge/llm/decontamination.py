"""Finding benchmark text in a corpus by a prefix-filtered set join, with built-in DataFrame functions only.

Each benchmark item is cut into *windows* of consecutive words, and a window is a set of word shingles. A stretch
of a document that holds enough of them has to hold one of the window's *prefix*, its rarest few in the corpus
(Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008). Only prefixes are
joined. A match fixes where the window would lie, so length and position rule out most of the rest, and what
remains is verified word by word over a stretch of the window's size.

The corpus is read twice, to count shingles and to probe, and its text is never shuffled. A broadcast bit table of
bounded size lets through the few positions that may match. It spares work and decides nothing, so the benchmark
may be of any size.

Many items may share a template. Windows that the same items hold get one name, their *holders*, a 128-bit digest
of the ids. Only those names travel with the occurrences, so a document meets a template's items once and not once
for every window and place.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caregauge.llm.words import split_normalized_words
from caregauge.operators.joins import join_group_aggregates
from caregauge.sources.folders import materialize

_DOCUMENT_KEY = ["doc_id", "version"]
_SIEVE_CELL_BITS = 20


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as benchmark text: a stretch in which ``containment`` of a window's shingles stand in their places.

    A window has ``window`` words and a shingle ``width``; a shorter item or window is one by itself. At a
    containment of 1 the stretch equals the window.
    """

    window: int = 10
    width: int = 3
    containment: float = 1.0

    def __post_init__(self):
        if not (1 <= self.width <= self.window and 0 < self.containment <= 1):
            raise ValueError(
                "width must be from 1 to window, and containment above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``n_hit``, ``spans``, ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text``. Words are :func:`plain_words`. ``n_hit`` counts the words inside any
    occurrence of a window, ``spans`` are their ranges (from 0, the end excluded), and ``item_ids`` are the sorted,
    distinct ids of the items whose windows occur.

    A null or empty text has no words, on either side, and a text of any length is searched whole. Repeated
    documents give repeated rows, rows that only share an id are judged apart, and repeated items count once. An item
    with a null id marks words but is not listed. Shingles that are equally rare go by their hash, which affects
    no result. Other columns are ignored.
    """
    search = _search_benchmark_windows(docs, benchmark, overlap)
    covered = materialize(_aggregate_coverage(search.hits))
    named = search.with_items(
        covered.select(*_DOCUMENT_KEY, F.explode("holders").alias("holders"))
    )
    items = named.groupBy(_DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    findings = join_group_aggregates(covered.drop("holders"), items, _DOCUMENT_KEY)
    found = join_group_aggregates(search.texts, findings, _DOCUMENT_KEY, "left")
    return found.select(
        "doc_id",
        F.col("n_words").cast("bigint"),
        F.zeroifnull("n_hit").cast("bigint").alias("n_hit"),
        *(F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """``docs`` without the ids under which benchmark text was found. Null is an id like any other."""
    found = materialize(
        find_contamination(docs, benchmark, overlap)
        .filter("contaminated")
        .select("doc_id")
        .distinct()
    )
    return docs.join(found, docs["doc_id"].eqNullSafe(found["doc_id"]), "left_anti")


def find_leaked_items(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """The benchmark's side of :func:`find_contamination`, for scoring a model on the items that it cannot have seen.

    One row per ``item_id``: its distinct ``n_windows``, the ``n_found`` of them that occur, and the ``n_docs`` that
    hold any. Rows that share an id are one item, null included, and an item without words has zeros. Documents
    with the same id and text count once.
    """
    search = _search_benchmark_windows(docs, benchmark, overlap)
    hits = materialize(search.hits.drop("start"))
    occurring = hits.select("window").distinct().withColumn("occurs", F.lit(True))
    windows = join_group_aggregates(search.uses, occurring, ["window"], "left").groupBy(
        "item_id"
    )
    holding = (
        search.with_items(hits.select(*_DOCUMENT_KEY, "holders").distinct())
        .drop("holders")
        .distinct()
    )
    items = benchmark.select("item_id").distinct()
    for figures in (
        windows.agg(
            F.count("*").alias("n_windows"), F.count("occurs").alias("n_found")
        ),
        holding.groupBy("item_id").agg(F.count("*").alias("n_docs")),
    ):
        items = join_group_aggregates(items, figures, ["item_id"], "left")
    return items.fillna(0, ["n_windows", "n_found", "n_docs"])


@dataclass(frozen=True)
class _SearchResult:
    """The ``texts`` searched, the verified ``hits`` in them, and the ``uses`` of ``windows`` by items."""

    texts: DataFrame
    hits: DataFrame
    windows: DataFrame
    uses: DataFrame

    def with_items(self, rows: DataFrame) -> DataFrame:
        """A row for each ``item_id`` among a row's ``holders``."""
        members = (
            join_group_aggregates(self.uses, self.windows, ["window"])
            .select("holders", "item_id")
            .distinct()
        )
        return join_group_aggregates(rows, members, ["holders"])


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> _SearchResult:
    uses = materialize(_explode_item_windows(benchmark, overlap.window))
    halves = (
        F.sum(F.xxhash64(F.lit(half), "item_id").cast("decimal(20, 0)")).cast("string")
        for half in (0, 1)
    )
    windows = uses.groupBy("window").agg(
        F.md5(F.concat_ws(" ", *halves)).alias("holders")
    )
    shingles = materialize(_explode_window_shingles(windows, overlap.width))
    widths = sorted(
        width for (width,) in shingles.select("width").distinct().collect()
    ) or [overlap.width]
    positions = _explode_doc_shingles(docs, widths)

    frequencies = (
        _with_bloom_filter_flag(positions, shingles)
        .filter("may_match")
        .groupBy("shingle")
        .count()
    )
    prefixes = materialize(
        _select_prefix_shingles(shingles, frequencies, overlap.containment)
    )
    probes = materialize(
        _build_probes(
            _with_bloom_filter_flag(positions, prefixes), overlap.window, widths[0]
        )
    )
    return _SearchResult(
        texts=probes.filter("opens_text").select(*_DOCUMENT_KEY, "n_words"),
        hits=_verify_candidates(probes.filter("may_match").join(prefixes, "shingle")),
        windows=shingles.filter("offset = 0").select("window", "holders"),
        uses=uses,
    )


def _shingle_hash(words: str, start: str, longest: int) -> Column:
    """The hash of the ``width`` words from a position on."""
    within = [
        F.when(F.col("width") > step, F.get(words, F.col(start) + step))
        for step in range(longest)
    ]
    return F.xxhash64("width", *within)


def _start_positions(values: str, length: Column) -> Column:
    return F.sequence(F.lit(0), F.size(values) - length)


def _explode_item_windows(benchmark: DataFrame, longest: int) -> DataFrame:
    items = benchmark.select(
        "item_id", split_normalized_words(F.col("text")).alias("words")
    ).filter(F.size("words") > 0)
    size = F.least(F.size("words"), F.lit(longest))
    windows = F.transform(
        _start_positions("words", size), lambda start: F.slice("words", start + 1, size)
    )
    return items.select("item_id", F.explode(windows).alias("window")).distinct()


def _explode_window_shingles(windows: DataFrame, width: int) -> DataFrame:
    sized = windows.withColumn("width", F.least(F.size("window"), F.lit(width)))
    placed = sized.withColumn(
        "offset", F.explode(_start_positions("window", F.col("width")))
    )
    return placed.withColumn("shingle", _shingle_hash("window", "offset", width))


def _explode_doc_shingles(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """The shingle of each width ``at`` each word, and a row for a text without words.

    Generated code passes ``words`` along by reference. It must be dropped before these rows are stored or shuffled.
    """
    split = docs.select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        split_normalized_words(F.col("text")).alias("words"),
    )
    placed = split.select("*", F.posexplode_outer("words").alias("at", "word")).drop(
        "word"
    )
    widened = placed.withColumn("width", F.explode_outer(F.lit(list(widths))))
    return widened.withColumn("shingle", _shingle_hash("words", "at", max(widths)))


def _with_bloom_filter_flag(positions: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``may_match``, which is true for every shingle of ``wanted`` and for few others: a blocked Bloom filter."""
    cell = F.shiftrightunsigned("shingle", 64 - _SIEVE_CELL_BITS)
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    sieve = wanted.groupBy(cell.alias("cell")).agg(F.bit_or(bits).alias("bits"))
    probed = positions.join(F.broadcast(sieve), cell == F.col("cell"), "left")
    return probed.withColumn(
        "may_match", F.col("bits").bitwiseAND(bits).eqNullSafe(bits)
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, containment: float
) -> DataFrame:
    """Each window's rarest shingles: one more than it may lack. Those that the corpus lacks need no probing."""
    share = Fraction(containment).limit_denominator(10_000)
    n_shingles = F.size("window") - F.col("width") + 1
    rarest_first = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = join_group_aggregates(
        shingles, frequencies, ["shingle"], "left"
    ).withColumns(
        {
            "needed": F.ceil(n_shingles * share.numerator / share.denominator),
            "rank": F.row_number().over(rarest_first),
        }
    )
    in_prefix = F.col("rank") <= n_shingles - F.col("needed") + 1
    return ranked.filter(in_prefix & F.col("count").isNotNull()).drop("rank", "count")


def _build_probes(sifted: DataFrame, window: int, first_width: int) -> DataFrame:
    """The positions that may match, each with the words that a window around it can reach; and one for every text."""
    opens_text = (F.zeroifnull("at") == 0) & (F.col("width") == first_width)
    context_start = F.greatest(F.col("at") - (window - 1), F.lit(0))
    return sifted.filter(F.col("may_match") | opens_text).select(
        *_DOCUMENT_KEY,
        F.size("words").alias("n_words"),
        opens_text.alias("opens_text"),
        "may_match",
        "at",
        "shingle",
        context_start.alias("context_start"),
        F.when(
            F.col("may_match"), F.slice("words", context_start + 1, 2 * window - 1)
        ).alias("context"),
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Each ``window`` that does occur, with its ``holders`` and its ``start`` in the document."""
    size = F.size("window")
    start = F.col("at") - F.col("offset")
    width = F.col("width")
    long_enough = F.col("n_words") >= size
    inside_text = (start >= 0) & (start + size <= F.col("n_words"))

    def in_its_place(offset: Column) -> Column:
        in_context = start - F.col("context_start") + offset
        return F.slice("context", in_context + 1, width) == F.slice(
            "window", offset + 1, width
        )

    n_contained = F.when(
        long_enough & inside_text,
        F.size(F.filter(_start_positions("window", width), in_its_place)),
    )
    occurring = candidates.filter(n_contained >= F.col("needed"))
    return occurring.select(*_DOCUMENT_KEY, start.alias("start"), "window", "holders")


def _aggregate_coverage(hits: DataFrame) -> DataFrame:
    """Each document's ``n_hit`` words, their ``spans``, and the distinct ``holders`` of its windows."""
    occurrence = F.struct(
        "start", (F.col("start") + F.size("window") - 1).alias("last")
    )
    each_words = F.transform(
        F.collect_set(occurrence), lambda each: F.sequence(each["start"], each["last"])
    )
    documents = hits.groupBy(_DOCUMENT_KEY).agg(
        F.sort_array(F.array_distinct(F.flatten(each_words))).alias("hit"),
        F.collect_set("holders").alias("holders"),
    )

    def edges(step: int) -> Column:
        return F.filter(
            "hit",
            lambda word, index: ~F.get("hit", index + step).eqNullSafe(word + step),
        )

    spans = F.zip_with(
        edges(-1),
        edges(1),
        lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
    )
    return documents.select(
        *_DOCUMENT_KEY, F.size("hit").alias("n_hit"), spans.alias("spans"), "holders"
    )

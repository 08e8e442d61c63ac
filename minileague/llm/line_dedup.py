"""Find repeated lines across documents, also when they differ by a few characters.

Built from DataFrame functions only. If two lines differ by at most ``t``
edits and one is cut into ``t + 1`` segments, one segment occurs unchanged in
the other, near its own place. Every distinct line is therefore indexed under
its segments, looks up the few substrings that can match a line of nearly its
own length, and each pair found this way is verified by a banded bit-parallel
edit distance.

Where many lines share one segment, as copies of a page with small changes do,
each is compared with one line of the group first: two lines can only match if
they leave that line near the same place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from minileague.llm.components import connected_components
from minileague.runtime import materialize

#: Edits (insertions, deletions, replacements) up to which two lines are the same.
MAX_EDITS = 2
#: Shorter lines are compared exactly: two edits make another short line of them.
MIN_CHARS = 25
#: Segments shared by more lines than this count as crowded.
CROWD = 50
#: Characters in the pieces by which two lines are compared roughly.
PIECE = 4
#: Lines are fetched for verification by this many buckets of their hash.
BUCKETS = 1 << 20
#: Stands for a length difference of 0 where a line meets its own segment.
OWN = -1
BLANKS = " \t\n\r\x0b\x0c"


def document_lines(docs: DataFrame) -> DataFrame:
    """``(doc_id, line_no, line)`` for every line with text, trimmed; numbering starts at 0."""
    exploded = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return exploded.select("doc_id", "line_no", F.btrim("line", F.lit(BLANKS)).alias("line")).where("line != ''")


def _segment_keys(lines: DataFrame, places: list[tuple[int, int, int]], parts: int) -> DataFrame:
    """``id, less, key`` for each line and place: the hash of the substring where a segment may be.

    A place ``(less, i, shift)`` is that of the i-th segment of a line that is
    ``less`` shorter, moved by ``shift``. Lines are cut into even segments, of
    which the last ones take the remainder. The hash covers the shorter line's
    length and the segment's number.
    """
    rows = F.explode(F.array(*[F.struct(*[F.lit(x).alias(n) for x, n in zip(place, ("less", "i", "shift"))]) for place in places]))
    spread = lines.select("id", "line", "n", rows.alias("at")).select("id", "line", "n", "at.*")
    evened = spread.selectExpr("*", "n - less as length", f"cast((n - less) div {parts} as int) as short", f"{parts} - (n - less) % {parts} as longer_from")
    cut = evened.selectExpr("*", "short * i + greatest(0, i - longer_from) + shift + 1 as start", "short + if(i >= longer_from, 1, 0) as size")
    return cut.where("start >= 1 and start + size <= n + 1").selectExpr("id", f"if(less = 0 and shift = 0, {OWN}, less) as less", "xxhash64(length, i, substring(line, start, size)) as key")


def segment_index(lines: DataFrame, max_edits: int) -> DataFrame:
    """``found, key``: each line under each of its segments."""
    parts = max_edits + 1
    return _segment_keys(lines, [(0, i, 0) for i in range(parts)], parts).select(F.col("id").alias("found"), "key")


def segment_probes(lines: DataFrame, max_edits: int) -> DataFrame:
    """``id, less, key``: the substrings under which a match that is ``less`` shorter is indexed.

    The line's own segments are among them, with ``OWN`` for ``less``.

    A segment can have moved only by the edits before it, and by the length
    difference less the edits after it; both limits together leave about
    ``max_edits ** 2 / 2`` places for each length.
    """
    parts, places = max_edits + 1, []
    for less in range(parts):
        for i in range(parts):
            after = max_edits - i
            places += [(less, i, shift) for shift in range(max(-i, less - after), min(i, less + after) + 1)]
    return _segment_keys(lines, places, parts)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def within_edits(left: Column, right: Column, max_edits: int) -> Column:
    """Whether ``right`` (equally long or up to ``max_edits`` longer) is within ``max_edits`` of ``left``.

    One column of the distance matrix is kept as two bit vectors of steps (up,
    down) between the ``2 * max_edits + 1`` cells around the diagonal, so a
    character costs the same few bit operations at any line length. The
    distance is summed along the diagonal that ends in the last cell.
    """
    width = 2 * max_edits + 1

    def band(value: Column) -> Column:
        return value.bitwiseAND(F.lit((1 << width) - 1))

    def matches(a: Column, char: Column, at: Column) -> Column:
        """The cells around the diagonal where ``a`` has this character."""
        bits = F.lit(0)
        for cell in range(width):
            row = at + (cell - max_edits)
            bits = bits + F.when((row >= 0) & (F.get(a, row) == char), F.lit(1 << cell)).otherwise(F.lit(0))
        return bits

    def advance(state: Column, same: Column) -> Column:
        up, down, at, gap = state["up"], state["down"], state["at"], state["gap"]
        free = band((same.bitwiseAND(up) + up).bitwiseXOR(up).bitwiseOR(same).bitwiseOR(down))

        def next_state(free: Column) -> Column:
            rise = band(down.bitwiseOR(F.bitwise_not(free.bitwiseOR(up))))
            moved = F.shiftright(free, 1)
            costs = F.call_function("shiftright", free, F.lit(max_edits) - gap).bitwiseAND(F.lit(1)) == 0
            return F.struct(
                band(free.bitwiseAND(up).bitwiseOR(F.bitwise_not(moved.bitwiseOR(rise)))).alias("up"),
                moved.bitwiseAND(rise).alias("down"),
                (at + 1).alias("at"),
                gap.alias("gap"),
                (state["edits"] + F.when((at >= gap) & costs, 1).otherwise(0)).alias("edits"),
            )

        return _let(free, next_state)

    def distance(part: Column) -> Column:
        gap = F.char_length(part["right"]) - F.char_length(part["left"])
        start = F.struct(
            F.lit(((1 << (max_edits + 1)) - 1) << max_edits).alias("up"),
            F.lit(0).alias("down"),
            F.lit(0).alias("at"),
            gap.alias("gap"),
            gap.alias("edits"),
        )
        a, b = F.split(part["left"], ""), F.split(part["right"], "")
        columns = _let(a, lambda a: F.transform(b, lambda char, at: matches(a, char, at)))
        close = F.aggregate(columns, start, advance, lambda end: end["edits"] <= max_edits)
        return F.when(part["right"] == "", True).when(F.size(missing_pieces(part["left"], part["right"], max_edits)) > max_edits, False).otherwise(close)

    return _let(differing_part(left, right), distance)


def _pieces(line: Column) -> Column:
    """Numbers of the whole pieces of a line, or 0 for a shorter one."""
    return F.sequence(F.lit(0), F.greatest(F.lit(1), (F.char_length(line) / PIECE).cast("int")) - 1)


def missing_pieces(left: Column, right: Column, max_edits: int) -> Column:
    """Numbers of the short pieces of ``left`` that don't occur in ``right`` near their own place.

    An edit spoils at most one piece and moves the others by one character, so
    lines within ``max_edits`` miss no more pieces than that. A longer insertion
    moves all that follows too far.
    """

    def gone(i: Column) -> Column:
        near = F.substring(right, F.greatest(F.lit(1), i * PIECE + (1 - max_edits)), F.lit(PIECE + 2 * max_edits))
        return ~F.contains(near, F.substring(left, i * PIECE + 1, F.lit(PIECE)))

    return F.filter(_pieces(left), gone)


def differing_part(left: Column, right: Column, blocks: int = 24) -> Column:
    """Both lines without the blocks of characters that they begin or end with alike, which leaves their distance as it is."""
    n = F.char_length(left)
    size = F.greatest(F.lit(8), (n / blocks).cast("int"))
    values = {"left": left, "right": right, "left_back": F.reverse(left), "right_back": F.reverse(right), "n": n, "size": size}

    def alike(a: Column, b: Column, size: Column, whole: Column) -> Column:
        def differs(k: Column) -> Column:
            return (k == whole) | (F.substring(a, k * size + 1, size) != F.substring(b, k * size + 1, size))

        first = F.array_position(F.transform(F.sequence(F.lit(0), whole), differs), True)
        return (first - 1).cast("int") * size

    def cut(x: Column) -> Column:
        whole = F.floor(x["n"] / x["size"]).cast("int")
        start = alike(x["left"], x["right"], x["size"], whole)
        end = alike(x["left_back"], x["right_back"], x["size"], whole)

        def middle(at: Column) -> Column:
            outside = at["start"] + F.least(at["end"], x["n"] - at["start"])
            return F.struct(*[F.substring(x[side], at["start"] + 1, F.char_length(x[side]) - outside).alias(side) for side in ("left", "right")])

        return _let(F.struct(start.alias("start"), end.alias("end")), middle)

    return _let(F.struct(*[value.alias(name) for name, value in values.items()]), cut)


def _texts(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """``id, line`` for at least all ``ids``. At most ``BUCKETS`` numbers are broadcast to leave out most others before anything is shuffled."""
    bucket = F.col("id").bitwiseAND(F.lit(BUCKETS - 1))
    wanted = ids.select(bucket.alias("bucket")).distinct()
    hashed = lines.select(F.xxhash64("line").alias("id"), "line").withColumn("bucket", bucket)
    return hashed.join(F.broadcast(wanted), "bucket", "left_semi").select("id", "line").distinct()


def _departures(members: DataFrame, texts: DataFrame, max_edits: int) -> DataFrame:
    """``members`` with the stretch (``leaves`` to ``gone``, in pieces) on which each departs from the ``pivot`` of its key.

    Up to ``leaves`` a line equals the pivot; beyond ``gone`` no beginning of it
    is within ``max_edits`` of the pivot's. If two lines are within
    ``max_edits``, neither leaves the pivot after the other is gone.
    """
    both = members.join(texts, "id").join(texts.toDF("pivot", "model"), "pivot")
    pieces, last = _pieces(F.col("model")), F.greatest(F.lit(1), (F.char_length("model") / PIECE).cast("int"))
    differs = F.transform(pieces, lambda i: F.substring("model", i * PIECE + 1, F.lit(PIECE)) != F.substring("line", i * PIECE + 1, F.lit(PIECE)))
    first = F.array_position(differs, True).cast("int")
    missing = missing_pieces(F.col("model"), F.col("line"), max_edits)
    return both.select(
        *members.columns,
        F.when(first > 0, first - 1).otherwise(last).alias("leaves"),
        F.coalesce(F.get(missing, F.lit(max_edits)), last).alias("gone"),
    )


def _crowded_pairs(lines: DataFrame, members: DataFrame, max_edits: int) -> DataFrame:
    """``found, id`` for lines under one crowded key that depart from its pivot on overlapping stretches.

    ``members`` has ``key, pivot, id, less`` for all that probe such a key,
    those indexed there included.
    """
    placed = materialize(_departures(members, _texts(lines, members.select("id")), max_edits))
    width = 4
    spread = placed.withColumn("stretch", F.explode(F.sequence((F.col("leaves") / width).cast("int"), (F.col("gone") / width).cast("int"))))
    indexed = spread.where(F.col("less") == OWN).select("key", "stretch", F.col("id").alias("found"), F.col("leaves").alias("l"), F.col("gone").alias("g"))
    overlap = (F.col("l") <= F.col("gone")) & (F.col("leaves") <= F.col("g"))
    once = F.col("stretch") == (F.greatest("l", "leaves") / width).cast("int")
    return indexed.join(spread, ["key", "stretch"]).where(overlap & once & _different()).select("found", "id")


def _different() -> Column:
    """Two lines, and of equally long ones each pair once."""
    return (F.col("found") != F.col("id")) & ((F.col("less") > 0) | (F.col("found") < F.col("id")))


def similar_lines(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS, crowd: int = CROWD) -> DataFrame:
    """``(a, b)``: hashes of all pairs of different lines within ``max_edits`` of each other.

    ``crowd`` decides only how pairs are looked for, not which are found.
    """
    distinct = (
        lines.select("line").distinct()
        .select(F.xxhash64("line").alias("id"), "line", F.char_length("line").alias("n"))
        .where(F.col("n") >= max(min_chars, 2 * max_edits + 2))
    )
    index, probes = segment_index(distinct, max_edits), segment_probes(distinct, max_edits)
    together = Window.partitionBy("key")
    sized = index.select("*", (F.count("*").over(together) > crowd).alias("crowded"), F.min("found").over(together).alias("pivot"))
    # Under a crowded key all meet its pivot only.
    meets = F.when(F.col("crowded"), F.col("found") == F.col("pivot")).otherwise(_different())
    met = materialize(sized.join(probes, "key").where(meets).select("crowded", F.when(F.col("crowded"), F.col("key")).alias("key"), "found", "id", "less"))
    members = met.where("crowded").select("key", F.col("found").alias("pivot"), "id", "less")
    pairs = met.where("not crowded").select("found", "id")
    if not members.isEmpty():
        pairs = pairs.union(_crowded_pairs(lines, members, max_edits))
    pairs = materialize(pairs.toDF("a", "b").distinct())
    texts = _texts(lines, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    return (
        pairs.join(texts.toDF("a", "left"), "a")
        .join(texts.toDF("b", "right"), "b")
        .where(within_edits(F.col("left"), F.col("right"), max_edits))
        .select("a", "b")
    )


def repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Each line with text, and the place where its class of equal or nearly equal lines begins.

    Returns ``doc_id, line_no, first_doc_id, first_line_no, n_links, kept``:
    ``n_links`` counts the different lines within ``max_edits``; ``kept`` is
    true for the first line of a class, by document and line number. Lines are
    compared without the white space around them. Null texts and blank lines
    have no rows; a document given twice under one id counts once.
    """
    lines = document_lines(docs)
    links = materialize(similar_lines(lines, max_edits, min_chars))
    classes = connected_components(links, "a", "b").select(F.col("node").alias("id"), F.col("component").alias("class"))
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("n_links"))
    linked = classes.join(degrees, "id")
    placed = (
        lines.select("doc_id", "line_no", F.xxhash64("line").alias("id")).distinct()
        .join(linked, "id", "left")
        .select("doc_id", "line_no", F.coalesce("class", "id").alias("class"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    firsts = placed.groupBy("class").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))
    return placed.join(firsts, "class").select(
        "doc_id",
        "line_no",
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.line_no").alias("first_line_no"),
        "n_links",
        (F.struct("doc_id", "line_no") == F.col("first")).alias("kept"),
    )


def drop_repeated_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``docs`` without the lines that an earlier line repeats; ``n_chars`` follows the text.

    A document that had text and loses all of it is dropped; one that had none
    stays as it is.
    """
    repeated = repeated_lines(docs, max_edits, min_chars).where("not kept")
    dropped = repeated.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))
    # The columns of a document stay within ``doc``, so they may have any names.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    lines = F.split("doc.text", "\n")
    left = F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped"), lambda i: F.get(lines, i))
    text = F.when(F.col("dropped").isNull(), F.col("doc.text")).otherwise(F.array_join(left, "\n"))
    out = whole.join(dropped, F.col("doc.doc_id") == F.col("doc_id"), "left").select("doc", "dropped", text.alias("left"))
    out = out.where(F.col("dropped").isNull() | (F.btrim("left", F.lit(BLANKS)) != ""))
    columns = {"text": F.col("left").alias("text")}
    if "n_chars" in docs.columns:
        shorter = F.char_length("left").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("dropped").isNull(), F.col("doc.n_chars")).otherwise(shorter).alias("n_chars")
    return out.select(*[columns.get(c, F.col(f"doc.`{c}`")) for c in docs.columns])

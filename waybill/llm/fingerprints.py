"""Document fingerprints for paragraph-level diffs, implemented in pure Spark SQL.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of a text's distinct
paragraphs. Each paragraph digest is inserted into one cell in each of three tables. A cell stores a
count, the XOR of its digests and the XOR of their checksums. Subtracting two sketches cancels their
common digests. The rest are decoded by peeling: a digest is recovered from a pure cell (one holding a
single digest) and removed from its other cells, which may become pure in turn. If peeling stalls, the
diff exceeds the sketch's capacity and is retried with larger sketches until it decodes.

All expressions operate on a single row, so there is no shuffle or key skew. Sketches are sparse, so
the cost scales with the number of paragraphs rather than the table size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    flatten,
    get,
    inline,
    lit,
    pmod,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from waybill.llm.expressions import let, null_to_empty
from waybill.operators.frames import with_pushdown_barrier

NUM_TABLES = 3
# Cells per table in a fingerprint. Enough to decode a diff of up to about 25 paragraphs, regardless of text length.
TABLE_WIDTH = 16
# Each retry uses eight times as many cells. The last width is large enough to effectively rule out collisions.
_RETRY_WIDTHS = [TABLE_WIDTH * 8**retry for retry in range(1, 19)]


def paragraph_digests(text: Column | str) -> Column:
    """Return the ``xxhash64`` of each distinct paragraph, defined as a trimmed, non-blank line."""
    lines = transform(
        split(null_to_empty(text), "\n"), lambda line: btrim(line, lit(" \t\r\v\f"))
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda paragraph: xxhash64(paragraph))
    )


def fingerprint(digests: Column) -> Column:
    """Build a sketch of the digests, serialised as hex ``place:count:digest:check`` for each non-empty cell."""

    def serialise_cell(cell: Column) -> Column:
        return concat_ws(
            ":",
            *[F.hex(cell[field]) for field in ("place", "count", "digest", "check")],
        )

    return array_join(
        transform(
            _sum_by_cell(_cell_updates(digests, 1, lit(TABLE_WIDTH))), serialise_cell
        ),
        " ",
    )


def subtract(old_fingerprint: Column, new_fingerprint: Column) -> Column:
    """Diff two versions using only their fingerprints.

    Returns the ``removed`` and ``added`` digests and a ``complete`` flag, which is false if peeling
    stalled before all of them were recovered.
    """
    return _peel_cells(
        concat(_parsed(old_fingerprint, 1), _parsed(new_fingerprint, -1)),
        lit(TABLE_WIDTH).cast("long"),
    )


def version(text: Column | str) -> Column:
    """Build the input to :func:`diff_with_retries`: a text's ``fingerprint``, plus its ``digests`` for retries."""

    def with_fingerprint(digests: Column) -> Column:
        return struct(
            digests.alias("digests"), fingerprint(digests).alias("fingerprint")
        )

    return let(paragraph_digests(text), with_fingerprint)


def diff_with_retries(old: Column, new: Column) -> Column:
    """Diff two :func:`version` structs, retrying with larger sketches until decoding completes.

    The result has the same schema as :func:`subtract`. ``width`` is the number of cells per table in
    the successful attempt.
    """

    def retry(attempt: Column, width: Column) -> Column:
        updates = concat(
            _cell_updates(old["digests"], 1, width),
            _cell_updates(new["digests"], -1, width),
        )
        return when(attempt["complete"], attempt).otherwise(_peel_cells(updates, width))

    widths = lit(_RETRY_WIDTHS).cast("ARRAY<LONG>")
    return aggregate(widths, subtract(old["fingerprint"], new["fingerprint"]), retry)


def compare_versions(df: DataFrame, base_col: str, other_cols: list[str]) -> DataFrame:
    """Replace the text columns with their fingerprints and diff each of ``other_cols`` against ``base_col``.

    ``base_col`` becomes a struct of ``fingerprint`` and ``paragraphs``. Each of ``other_cols`` becomes a
    struct of ``fingerprint, removed, added, width, likeness``, where ``likeness`` is the Jaccard
    similarity of the two paragraph sets. Null and blank texts have an empty fingerprint, and two such
    texts have a similarity of 1. Rows are processed independently, so duplicates get identical results
    and empty input gives empty output. All other columns are unchanged.
    """
    versions = with_pushdown_barrier(
        df.withColumns({name: version(name) for name in (base_col, *other_cols)}),
        [base_col, *other_cols],
    )
    old = col(base_col)
    paragraph_count = size(old["digests"])

    def summarise_diff(new: Column, diff: Column) -> Column:
        intersection_size = paragraph_count - size(diff["removed"])
        union_size = paragraph_count + size(diff["added"])
        return struct(
            new["fingerprint"].alias("fingerprint"),
            *[diff[field].alias(field) for field in ("removed", "added", "width")],
            coalesce(try_divide(intersection_size, union_size), lit(1.0)).alias(
                "likeness"
            ),
        )

    def compare_to_base(new: Column) -> Column:
        return let(diff_with_retries(old, new), lambda diff: summarise_diff(new, diff))

    base_summary = struct(
        old["fingerprint"].alias("fingerprint"), paragraph_count.alias("paragraphs")
    )
    results = struct(
        base_summary.alias(base_col),
        *[compare_to_base(col(name)).alias(name) for name in other_cols],
    )
    passthrough_cols = [
        name for name in df.columns if name not in (base_col, *other_cols)
    ]
    return versions.select(*passthrough_cols, inline(array(results))).select(
        *df.columns
    )


def _cell(index: Column, count: Column, digest: Column, checksum: Column) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _checksum(digest: Column) -> Column:
    return xxhash64(digest)


def _cell_updates(digests: Column, sign: int, width: Column) -> Column:
    """Return the cell updates that insert (``sign=1``) or delete (``sign=-1``) the digests."""

    def hash_to_cells(digest: Column) -> Column:
        indices = [
            table * width + pmod(xxhash64(digest, lit(table)), width)
            for table in range(NUM_TABLES)
        ]
        return array(
            *[
                _cell(index, lit(sign).cast("long"), digest, _checksum(digest))
                for index in indices
            ]
        )

    return flatten(transform(digests, hash_to_cells))


def _sum_by_cell(updates: Column) -> Column:
    """Aggregate updates by cell, ordered by cell index, and drop cells that cancel to zero."""

    def merge_cells(a: Column, b: Column) -> Column:
        digest, checksum = (
            a[field].bitwiseXOR(b[field]) for field in ("digest", "check")
        )
        return _cell(a["place"], a["count"] + b["count"], digest, checksum)

    def sum_runs(sorted_updates: Column) -> Column:
        def mark_run_start(update: Column, position: Column) -> Column:
            return when(
                ~update["place"].eqNullSafe(get(sorted_updates, position - 1)["place"]),
                position,
            )

        def sum_run(starts: Column, start: Column, run_index: Column) -> Column:
            end = coalesce(get(starts, run_index + 1), size(sorted_updates))
            return aggregate(
                F.slice(sorted_updates, start + 2, end - start - 1),
                get(sorted_updates, start),
                merge_cells,
            )

        run_starts = array_compact(transform(sorted_updates, mark_run_start))
        return let(
            run_starts,
            lambda starts: transform(
                starts, lambda start, run_index: sum_run(starts, start, run_index)
            ),
        )

    cells = let(sort_array(updates), sum_runs)
    return F.filter(
        cells,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _parsed(serialised: Column, sign: int) -> Column:
    def parse_cell(hex_fields: Column) -> Column:
        index, count, digest, checksum = (
            conv(hex_fields[field], 16, -10).cast("long") for field in range(4)
        )
        return _cell(index, sign * count, digest, checksum)

    return transform(
        array_remove(split(null_to_empty(serialised), " "), ""),
        lambda cell: let(split(cell, ":"), parse_cell),
    )


def _peel_cells(updates: Column, width: Column) -> Column:
    """Decode a sketch by repeatedly peeling pure (single-digest) cells until none remain."""

    def make_state(
        cells: Column, removed: Column, added: Column, stalled: Column
    ) -> Column:
        return struct(
            cells.alias("cells"),
            removed.alias("removed"),
            added.alias("added"),
            stalled.alias("stalled"),
        )

    def get_pure_digests(cells: Column, sign: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == sign)
            & (cell["check"] == _checksum(cell["digest"])),
        )
        return array_distinct(pure_cells["digest"])

    def peel_digests(state: Column, removed: Column, added: Column) -> Column:
        cells = _sum_by_cell(
            concat(
                state["cells"],
                _cell_updates(removed, -1, width),
                _cell_updates(added, 1, width),
            )
        )
        stalled = size(removed) + size(added) == 0
        return make_state(
            cells,
            concat(state["removed"], removed),
            concat(state["added"], added),
            stalled,
        )

    def peel_once(state: Column, _: Column) -> Column:
        pure_digests = array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        return when(state["stalled"], state).otherwise(
            let(pure_digests, lambda pair: peel_digests(state, pair[0], pair[1]))
        )

    def build_result(state: Column) -> Column:
        changes = [
            sort_array(state[field]).alias(field) for field in ("removed", "added")
        ]
        return struct(
            *changes,
            (size(state["cells"]) == 0).alias("complete"),
            width.alias("width"),
        )

    def peel_all(cells: Column) -> Column:
        empty_array = array().cast("ARRAY<LONG>")
        # Every iteration but the last empties a cell, so one iteration per cell is always enough.
        return aggregate(
            cells,
            make_state(cells, empty_array, empty_array, lit(False)),
            peel_once,
            build_result,
        )

    return let(_sum_by_cell(updates), peel_all)

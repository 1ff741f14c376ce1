"""Fingerprints for paragraph-level diffs, based on invertible Bloom lookup tables (Eppstein et al., 2011).

Each paragraph's digest is inserted into one cell in each of three tables. A cell stores the count of its digests, their
XOR and the XOR of their checksums. Subtracting two sketches cancels the common paragraphs. A *pure* cell, with a single
digest left, reveals that digest; removing it from its other cells may make those pure, and so on. This *peeling* fails
if the number of differing paragraphs exceeds about twice the table width, and is then retried with wider tables.

A paragraph is a non-blank line with surrounding whitespace trimmed. A text is treated as a set of paragraphs, so order
and duplicates are ignored. Only non-empty cells are stored. All operations are row-level expressions using built-in
Spark functions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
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
    map_from_arrays,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from aisleflow.llm.columns import let, unnest_row, nest_row

WHITE_SPACE = " \t\x0b\x0c\r"
NUM_TABLES = 3
DEFAULT_WIDTH = 32
WIDTH_GROWTH_FACTOR = 8
MAX_WIDTH = 2**29
# Each step peels every pure cell, so even the largest decodable difference takes only a few dozen steps.
MAX_PEELING_STEPS = 48
SIGNED_DIGESTS_TYPE = "array<struct<digest: bigint, count: int>>"
COMPARISON_TYPE = "struct<decoded: boolean, width: int, removed: array<bigint>, added: array<bigint>, likeness: double>"


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of a text's paragraphs, or an empty array for null text."""
    return array_distinct(
        transform(_split_paragraphs(text), lambda paragraph: xxhash64(paragraph))
    )


def find_paragraphs_by_digest(text: Column, digests: Column) -> Column:
    """Return the paragraphs of ``text`` that match ``digests``, e.g. the digests recovered by a comparison."""

    def look_up(paragraphs: Column) -> Column:
        by_digest = map_from_arrays(
            transform(paragraphs, lambda paragraph: xxhash64(paragraph)), paragraphs
        )
        requested = map_from_arrays(digests, digests)
        matches = map_zip_with(
            by_digest,
            requested,
            lambda _, paragraph, digest: when(digest.isNotNull(), paragraph),
        )
        return F.filter(map_values(matches), lambda paragraph: paragraph.isNotNull())

    return let(array_distinct(_split_paragraphs(text)), look_up)


def sketch(digests: Column, width: Column | int = DEFAULT_WIDTH) -> Column:
    """Build a sketch from distinct digests: a struct of the table ``width``, digest count (``size``) and ``cells``."""
    width = lit(width)

    def build(bound_digests: Column) -> Column:
        signed_digests = transform(
            bound_digests, lambda digest: _make_signed_digest(digest, lit(1))
        )
        return _sketch(
            width,
            F.size(bound_digests),
            _sum_cells(_digests_to_cells(signed_digests, width)),
        )

    return let(digests, build)


def to_fingerprint(sketch_col: Column) -> Column:
    """Serialize a sketch as ``width:size:`` followed by each cell as ``place.count.digest.check``, in hexadecimal."""

    def serialize_cell(cell: Column) -> Column:
        return concat_ws(
            ".",
            *(F.hex(cell[field]) for field in ("place", "count", "digest", "check")),
        )

    def serialize_sketch(bound_sketch: Column) -> Column:
        cells = array_join(transform(bound_sketch["cells"], serialize_cell), ",")
        return concat_ws(
            ":", F.hex(bound_sketch["width"]), F.hex(bound_sketch["size"]), cells
        )

    return let(sketch_col, serialize_sketch)


def from_fingerprint(fingerprint: Column) -> Column:
    def parse_hex(digits: Column, data_type: str = "int") -> Column:
        return conv(digits, 16, -10).cast(data_type)

    def parse_cell(fields: Column) -> Column:
        return _make_cell(
            parse_hex(fields[0]),
            parse_hex(fields[1]),
            parse_hex(fields[2], "bigint"),
            parse_hex(fields[3], "bigint"),
        )

    def parse_sketch(parts: Column) -> Column:
        cell_strings = array_remove(split(parts[2], ","), "")
        cells = transform(
            cell_strings, lambda cell_string: let(split(cell_string, r"\."), parse_cell)
        )
        return _sketch(parse_hex(parts[0]), parse_hex(parts[1]), cells)

    return let(split(fingerprint, ":"), parse_sketch)


def compare_sketches(old: Column, new: Column) -> Column:
    """Compare two sketches without the original texts and return the result as a struct.

    If ``decoded`` is true, ``removed`` and ``added`` hold the differing digests and ``likeness`` is the Jaccard
    similarity of the paragraph sets (1 if both are empty). Otherwise these fields are null, which is always the case
    for sketches of different widths. ``width`` is the width of the old sketch.
    """

    def build_result(pair: Column, peeled: Column) -> Column:
        is_same_width = pair["old"]["width"] == pair["new"]["width"]
        is_decoded = coalesce(
            is_same_width & (F.size(peeled["cells"]) == 0), lit(False)
        )
        removed, added = (
            _filter_digests_by_count(peeled["found"], count) for count in (1, -1)
        )
        old_size = pair["old"]["size"]
        similarity = coalesce(
            try_divide(old_size - F.size(removed), old_size + F.size(added)), lit(1.0)
        )
        diff = {
            "removed": sort_array(removed),
            "added": sort_array(added),
            "likeness": similarity,
        }
        diff_fields = [
            when(is_decoded, value).alias(name) for name, value in diff.items()
        ]
        return struct(
            is_decoded.alias("decoded"),
            pair["old"]["width"].alias("width"),
            *diff_fields,
        )

    def compare(pair: Column) -> Column:
        difference = _subtract(pair["old"]["cells"], pair["new"]["cells"])
        return let(
            _peel(difference, pair["old"]["width"]),
            lambda peeled: build_result(pair, peeled),
        )

    return let(struct(old.alias("old"), new.alias("new")), compare)


def reconcile(
    old: Column, new: Column, old_digests: Column, new_digests: Column
) -> Column:
    """Run :func:`compare_sketches`, retrying with progressively wider sketches of the digests if peeling fails."""

    def try_decode(previous: Column, _: Column) -> Column:
        next_width = previous["width"] * WIDTH_GROWTH_FACTOR
        versions = (old, old_digests), (new, new_digests)
        sketches = [
            when(previous.isNull(), initial).otherwise(sketch(digests, next_width))
            for initial, digests in versions
        ]
        return when(
            previous["decoded"]
            | (previous["width"] > MAX_WIDTH // WIDTH_GROWTH_FACTOR),
            previous,
        ).otherwise(compare_sketches(*sketches))

    return aggregate(
        sequence(lit(1), lit(MAX_WIDTH.bit_length())),
        lit(None).cast(COMPARISON_TYPE),
        try_decode,
    )


def fingerprint_documents(
    documents: DataFrame, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Add a deterministic ``fingerprint`` of each row's text, treating null text as empty."""
    fingerprint = to_fingerprint(
        sketch(paragraph_digests(col("text")), _validate_width(width))
    )
    return unnest_row(nest_row(documents, fingerprint=fingerprint), "fingerprint")


def compare_versions(
    versions: DataFrame, old_col: str, new_col: str, width: int = DEFAULT_WIDTH
) -> DataFrame:
    """Compare two text columns row by row, treating null as empty.

    Adds the ``removed`` and ``added`` paragraphs, the Jaccard similarity (``likeness``) and the decoding ``width``.
    """
    rows = nest_row(versions, old=col(old_col), new=col(new_col))
    sides = ("old", "new")
    with_digests = rows.withColumns(
        {f"{side}_digests": paragraph_digests(col(side)) for side in sides}
    )
    sketches = {
        f"{side}_sketch": sketch(col(f"{side}_digests"), _validate_width(width))
        for side in sides
    }
    comparison = reconcile(
        *map(col, ("old_sketch", "new_sketch", "old_digests", "new_digests"))
    )
    compared = with_digests.withColumns(sketches).select(
        "row", *sides, inline(array(comparison))
    )
    paragraph_columns = {
        name: find_paragraphs_by_digest(col(side), col(name))
        for name, side in (("removed", "old"), ("added", "new"))
    }
    return unnest_row(
        compared.withColumns(paragraph_columns), "removed", "added", "likeness", "width"
    )


def _validate_width(width: int) -> int:
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"The width has to lie between 1 and {MAX_WIDTH}")
    return width


def _split_paragraphs(text: Column) -> Column:
    lines = split(coalesce(text, lit("")), "\n")
    return array_remove(
        transform(lines, lambda line: btrim(line, lit(WHITE_SPACE))), ""
    )


def _sketch(width: Column, size: Column, cells: Column) -> Column:
    return struct(width.alias("width"), size.alias("size"), cells.alias("cells"))


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        index.alias("place"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _make_signed_digest(digest: Column, count: Column) -> Column:
    return struct(digest.alias("digest"), count.alias("count"))


def _filter_digests_by_count(signed_digests: Column, count: int) -> Column:
    return F.filter(signed_digests, lambda entry: entry["count"] == count)["digest"]


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 24)


def _digests_to_cells(signed_digests: Column, width: Column) -> Column:
    """Map each digest to one cell per table, without aggregating the cells."""

    def make_cells(entry: Column) -> Column:
        digest = entry["digest"]
        indices = [
            table * width + pmod(xxhash64(digest, lit(table)), width)
            for table in range(NUM_TABLES)
        ]
        return array(
            *(
                _make_cell(index.cast("int"), entry["count"], digest, _checksum(digest))
                for index in indices
            )
        )

    return flatten(transform(signed_digests, make_cells))


def _sum_cells(cells: Column) -> Column:
    """Sum cells with the same index (``place``) using sort-based aggregation, and drop empty results."""

    def add_cells(left: Column, right: Column) -> Column:
        xors = (left[field].bitwiseXOR(right[field]) for field in ("digest", "check"))
        return _make_cell(left["place"], left["count"] + right["count"], *xors)

    def sum_runs(sorted_cells: Column, starts: Column) -> Column:
        def sum_run(start: Column, run_index: Column) -> Column:
            last = coalesce(get(starts, run_index + 1), F.size(sorted_cells)) - 1
            run_sum = aggregate(
                sequence(start + 1, last),
                sorted_cells[start],
                lambda acc, i: add_cells(acc, sorted_cells[i]),
            )
            return when(last == start, sorted_cells[start]).otherwise(run_sum)

        return transform(starts, sum_run)

    def sum_sorted(sorted_cells: Column) -> Column:
        def run_start_or_null(cell: Column, i: Column) -> Column:
            return when(~cell["place"].eqNullSafe(get(sorted_cells, i - 1)["place"]), i)

        starts = F.filter(
            transform(sorted_cells, run_start_or_null), lambda start: start.isNotNull()
        )
        return let(starts, lambda bound_starts: sum_runs(sorted_cells, bound_starts))

    sums = let(sort_array(cells), sum_sorted)
    return F.filter(
        sums,
        lambda cell: (cell["count"] != 0)
        | (cell["digest"] != 0)
        | (cell["check"] != 0),
    )


def _subtract(left: Column, right: Column) -> Column:
    negated = transform(
        right,
        lambda cell: _make_cell(
            cell["place"], -cell["count"], cell["digest"], cell["check"]
        ),
    )
    return _sum_cells(concat(left, negated))


def _peel(difference: Column, width: Column) -> Column:
    """Decode a sketch difference into a struct of recovered signed digests (``found``) and remaining ``cells``."""

    def make_state(cells: Column, recovered: Column, is_done: Column) -> Column:
        return struct(
            cells.alias("cells"), recovered.alias("found"), is_done.alias("is_over")
        )

    def find_pure_digests(cells: Column) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (F.abs(cell["count"]) == 1)
            & (cell["check"] == _checksum(cell["digest"])),
        )

        def deduplicate(bound_cells: Column, count: int) -> Column:
            # Spark deduplicates numbers by hashing, but structs by pairwise comparison.
            digests = array_distinct(_filter_digests_by_count(bound_cells, count))
            return transform(
                digests, lambda digest: _make_signed_digest(digest, lit(count))
            )

        return let(
            pure_cells,
            lambda bound_cells: concat(
                deduplicate(bound_cells, 1), deduplicate(bound_cells, -1)
            ),
        )

    def peel_once(state: Column, _: Column) -> Column:
        def remove_digests(pure_digests: Column) -> Column:
            remaining_cells = _subtract(
                state["cells"], _digests_to_cells(pure_digests, width)
            )
            return make_state(
                remaining_cells,
                concat(state["found"], pure_digests),
                F.size(pure_digests) == 0,
            )

        return when(state["is_over"], state).otherwise(
            let(find_pure_digests(state["cells"]), remove_digests)
        )

    initial_state = make_state(
        difference, array().cast(SIGNED_DIGESTS_TYPE), lit(False)
    )
    return aggregate(sequence(lit(1), lit(MAX_PEELING_STEPS)), initial_state, peel_once)

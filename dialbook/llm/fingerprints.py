"""Document fingerprints that identify the paragraphs changed between versions (Goodrich and Mitzenmacher, 2011).

A fingerprint is an invertible Bloom lookup table (IBLT) sketch. Each paragraph digest is added to three cells, which
store a count and the XOR of the digests and of their checksums. Subtracting two sketches cancels all common
paragraphs. A pure cell, which holds a single digest, reveals that digest, and removing it from its other cells
exposes more pure cells. If this peeling stalls, the difference exceeds the sketch's capacity and a larger one is tried.

Sketches are stored sparsely as arrays of non-empty cells, so the cost of a large one depends only on its contents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    explode,
    flatten,
    get,
    inline,
    lit,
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

from dialbook.llm.columns import WHITESPACE_CHARS, let, unpack_row, pack_row, whole_text

# A digest maps to one cell in each of three sections. The stored width decodes up to about 15 differing paragraphs.
NUM_SECTIONS = 3
SECTION_WIDTH = 8

_WIDTH_GROWTH_FACTOR = 16
_MAX_PEEL_ROUNDS = 24

_CELLS_SCHEMA = "array<struct<cell: long, count: long, digest: long, checksum: long>>"
_ATTEMPT_SCHEMA = "struct<difference: struct<removed: array<long>, added: array<long>, complete: boolean>, width: long>"
_RECOVERED_SCHEMA = "array<struct<digest: long, count: long>>"


def paragraph_digests(text: Column) -> Column:
    """Return the XXH64 of each distinct paragraph, where a paragraph is a non-blank line."""
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    return array_distinct(transform(lines, lambda line: xxhash64(line)))


def build_sketch(digests: Column, width: Column | int = SECTION_WIDTH) -> Column:
    """Build the IBLT sketch of a set of digests, with ``width`` cells per section."""
    return _aggregate_cells(_unaggregated_sketch(digests, width))


def fingerprint(sketch: Column) -> Column:
    """Serialize a sketch as ``iblt`` followed by each cell's index, count, digest and checksum in hex."""
    fields = ("cell", "count", "digest", "checksum")
    cells = transform(
        sketch, lambda cell: concat_ws(":", *(F.hex(cell[field]) for field in fields))
    )
    return concat_ws(" ", lit("iblt"), cells)


def parse_fingerprint(text: Column) -> Column:
    """Parse a ``fingerprint`` string back into a sketch."""

    def parse_cell(fields: Column) -> Column:
        return struct(
            *(conv(fields[index], 16, -10).cast("long") for index in range(4))
        )

    hex_cells = F.filter(split(text, " "), lambda _, index: index > 0)
    return transform(hex_cells, lambda cell: let(split(cell, ":"), parse_cell)).cast(
        _CELLS_SCHEMA
    )


def peel_difference(
    old: Column, new: Column, width: Column | int = SECTION_WIDTH
) -> Column:
    """Recover the ``removed`` and ``added`` digests from two sketches alone, and flag whether they are ``complete``."""

    def peel(state: Column, pure: Column) -> Column:
        removals = flatten(
            transform(
                pure,
                lambda entry: _cell_entries(entry["digest"], -entry["count"], width),
            )
        )
        remaining = when(
            F.size(pure) > 0, _aggregate_cells(concat(state["cells"], removals))
        ).otherwise(state["cells"])
        return _peel_state(remaining, concat(state["found"], pure), F.size(pure) > 0)

    def run_round(state: Column, _: Column) -> Column:
        return when(
            state["moving"],
            let(_pure_cell_digests(state["cells"]), lambda pure: peel(state, pure)),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        def select_digests(count: int) -> Column:
            return sort_array(
                F.filter(state["found"], lambda entry: entry["count"] == count)[
                    "digest"
                ]
            )

        complete = F.size(state["cells"]) == 0
        return struct(
            select_digests(1).alias("removed"),
            select_digests(-1).alias("added"),
            complete.alias("complete"),
        )

    negated = transform(
        new,
        lambda cell: _cell_struct(
            cell["cell"], -cell["count"], cell["digest"], cell["checksum"]
        ),
    )
    initial_state = _peel_state(
        _aggregate_cells(concat(old, negated)),
        array().cast(_RECOVERED_SCHEMA),
        lit(True),
    )
    return aggregate(
        sequence(lit(1), lit(_MAX_PEEL_ROUNDS)), initial_state, run_round, finalize
    )


def version(text: Column) -> Column:
    """Build the input of ``compare_versions``: a text's paragraph ``digests`` and their sketch, ``table``."""
    return let(
        paragraph_digests(text),
        lambda digests: struct(
            digests.alias("digests"), build_sketch(digests).alias("table")
        ),
    )


def compare_versions(old: Column, new: Column) -> Column:
    """Diff two ``version`` columns, returning the ``removed`` and ``added`` digests, ``likeness`` and ``cells``.

    ``likeness`` is the Jaccard similarity of the paragraph sets, or 1 if both are empty. ``cells`` is the size of the
    sketch that was successfully peeled; the largest size tried gives every digest its own cells.
    """

    def build_attempt(difference: Column, width: Column) -> Column:
        return struct(difference.alias("difference"), width.alias("width"))

    def try_width(previous: Column, width: Column) -> Column:
        def get_sketch(doc: Column) -> Column:
            return when(width == SECTION_WIDTH, doc["table"]).otherwise(
                _unaggregated_sketch(doc["digests"], width)
            )

        done = previous["difference"]["complete"]
        return when(done, previous).otherwise(
            build_attempt(
                peel_difference(get_sketch(old), get_sketch(new), width), width
            )
        )

    def summarize(attempt: Column) -> Column:
        removed = attempt["difference"]["removed"]
        added = attempt["difference"]["added"]
        size = F.size(old["digests"])
        return struct(
            removed.alias("removed"),
            added.alias("added"),
            coalesce(
                try_divide(size - F.size(removed), size + F.size(added)), lit(1.0)
            ).alias("likeness"),
            (attempt["width"] * NUM_SECTIONS).alias("cells"),
        )

    widths = array(
        *(
            lit(SECTION_WIDTH * _WIDTH_GROWTH_FACTOR**exponent).cast("long")
            for exponent in range(15)
        )
    )
    return aggregate(widths, lit(None).cast(_ATTEMPT_SCHEMA), try_width, summarize)


def with_fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, a string of under 1 KB regardless of document length.

    It depends only on the set of paragraphs, ignoring order and duplicates. Null, empty and blank texts produce an
    empty sketch. Each row is fingerprinted independently.
    """
    return documents.withColumn(
        "fingerprint", fingerprint(build_sketch(paragraph_digests(whole_text(text))))
    )


def with_changes(versions: DataFrame, old: str, new: str) -> DataFrame:
    """Add the ``compare_versions`` fields for two text columns. A null text has no paragraphs."""
    version_pair = struct(
        version(whole_text(old)).alias("old"), version(whole_text(new)).alias("new")
    )
    sketched = versions.select(
        pack_row(versions).alias("row"), inline(array(version_pair))
    )
    compared = sketched.select(
        "row", inline(array(compare_versions(col("old"), col("new"))))
    )
    return unpack_row(compared, {name: col(name) for name in compared.columns[1:]})


def with_comparisons(
    documents: DataFrame, other_columns: Sequence[str], text: str = "text"
) -> DataFrame:
    """Add the text's ``fingerprint`` and a ``comparisons`` struct with one field per text column in ``other_columns``.

    Each field holds the other text's ``fingerprint`` and the ``compare_versions`` fields. Each text is sketched once,
    a null text has no paragraphs, and rows are processed independently. Existing columns with either name are replaced.
    """
    # Generators stop Spark from inlining an expensive struct expression into every reference to it.
    versions = transform(
        array(*map(whole_text, [text, *other_columns])), lambda x: version(x)
    )
    sketched = documents.select(
        pack_row(documents).alias("row"), explode(array(versions)).alias("versions")
    )
    base = col("versions")[0]

    def compare_to_base(other: Column) -> Column:
        return let(
            compare_versions(base, other),
            lambda diff: diff.withField("fingerprint", fingerprint(other["table"])),
        )

    diffs = transform(F.slice("versions", 2, len(other_columns)), compare_to_base)
    compared = sketched.select(
        "row", base["table"].alias("table"), explode(array(diffs)).alias("in_order")
    )
    comparisons = struct(
        *(
            col("in_order")[index].alias(name)
            for index, name in enumerate(other_columns)
        )
    )
    return unpack_row(
        compared, {"fingerprint": fingerprint(col("table")), "comparisons": comparisons}
    )


def _cell_struct(
    cell: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return struct(
        cell.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("checksum"),
    )


def _peel_state(cells: Column, recovered: Column, made_progress: Column) -> Column:
    return struct(
        cells.alias("cells"), recovered.alias("found"), made_progress.alias("moving")
    )


def _checksum(digest: Column) -> Column:
    return shiftrightunsigned(xxhash64(digest), 16)


def _cell_entries(digest: Column, count: Column, width: Column | int) -> Column:
    """Return the entries that a digest contributes to the sketch, one per section."""

    def build_entry(section: int) -> Column:
        cell = pmod(xxhash64(digest, lit(section)), lit(width)) * NUM_SECTIONS + section
        return _cell_struct(cell, count.cast("long"), digest, _checksum(digest))

    return array(*map(build_entry, range(NUM_SECTIONS)))


def _unaggregated_sketch(digests: Column, width: Column | int) -> Column:
    """Build a sketch without aggregating its entries by cell. Subtracting sketches aggregates them anyway."""
    return flatten(
        transform(digests, lambda digest: _cell_entries(digest, lit(1), width))
    )


def _pure_cell_digests(cells: Column) -> Column:
    """Return the distinct digests in pure cells, with a count of 1 for the old version and -1 for the new."""
    pure = F.filter(
        cells,
        lambda cell: (F.abs(cell["count"]) == 1)
        & (_checksum(cell["digest"]) == cell["checksum"]),
    )
    recovered = transform(
        pure,
        lambda cell: struct(
            cell["digest"].alias("digest"), cell["count"].alias("count")
        ),
    )

    # Avoid Spark's array_distinct, which would compare every pair of structs.
    def deduplicate(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, index: ~entry["digest"].eqNullSafe(
                get(ordered, index - 1)["digest"]
            ),
        )

    return let(sort_array(recovered), deduplicate)


def _aggregate_cells(entries: Column) -> Column:
    """Aggregate the entries by cell and return the non-empty cells, sorted by index."""

    def merge(acc: Column, entry: Column) -> Column:
        xors = (acc[field].bitwiseXOR(entry[field]) for field in ("digest", "checksum"))
        return _cell_struct(acc["cell"], acc["count"] + entry["count"], *xors)

    def aggregate_sorted(ordered: Column) -> Column:
        def mark_run_start(entry: Column, index: Column) -> Column:
            return when(
                ~entry["cell"].eqNullSafe(get(ordered, index - 1)["cell"]), index
            )

        def sum_runs(starts: Column) -> Column:
            def sum_run(start: Column, run_index: Column) -> Column:
                last = coalesce(get(starts, run_index + 1), F.size(ordered)) - 1
                total = aggregate(
                    sequence(start + 1, last),
                    ordered[start],
                    lambda acc, i: merge(acc, ordered[i]),
                )
                return when(last == start, ordered[start]).otherwise(total)

            return transform(starts, sum_run)

        return let(array_compact(transform(ordered, mark_run_start)), sum_runs)

    return F.filter(
        let(sort_array(entries), aggregate_sorted),
        lambda cell: (cell["count"] != 0) | (cell["checksum"] != 0),
    )

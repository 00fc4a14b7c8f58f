"""Strict extraction of typed fields from parsed JSON (Spark VARIANT) documents.

`from_json` cannot tell a missing key from a null one and silently turns a quoted or
overflowing number into null. VARIANT keeps both distinctions: a field read as a variant
is SQL NULL when the key (or a parent) is absent, a variant null when the JSON value is null,
and `schema_of_variant` reports the JSON type of a scalar.

All fields are taken from a document in one pass over its keys. Extraction then runs as staged
projections (node, then its type, then value and state), so every sub-expression is evaluated once
per row and referenced by name afterwards. Each extracted
field `f` yields two columns: `f` (typed value, null unless well formed) and `f__state`:
'missing', 'null', 'bad' (present but malformed) or 'ok'.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An ISO instant: date, 'T', hours and minutes, optional seconds and fraction, optional
# 'Z' or +HH:MM / -HH:MM offset (no offset means UTC).
INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})T(\d{2}):(\d{2})(?::(\d{2})(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
)
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def parse_instant(text: Column) -> Column:
    """The instant an ISO timestamp names (see INSTANT_PATTERN), or null if malformed."""

    def part(i: int) -> Column:
        return F.regexp_extract(text, INSTANT_PATTERN, i)

    # The usual form with seconds and a Z needs no taking apart.
    usual = F.when(F.endswith(text, F.lit("Z")), text.try_cast("timestamp"))
    seconds = F.when(part(4) == "", F.lit("00")).otherwise(part(4))
    offset = F.when(part(6).isin("", "Z"), F.lit("+00:00")).otherwise(part(6))
    canonical = F.concat(
        part(1), F.lit("T"), part(2), F.lit(":"), part(3), F.lit(":"), seconds, part(5), offset
    )
    return F.when(F.regexp_like(text, F.lit(INSTANT_PATTERN)), F.coalesce(usual, canonical.try_cast("timestamp")))


def _shape(paths: Iterable[str]) -> str:
    """The type of an object that holds the values at `paths` as variants."""
    tree: dict = {}
    for path in paths:
        *parents, last = path.removeprefix("$.").split(".")
        reduce(lambda at, key: at.setdefault(key, {}), parents, tree)[last] = None

    def ddl(node: dict | None) -> str:
        return "variant" if node is None else f"struct<{', '.join(f'`{key}`: {ddl(child)}' for key, child in node.items())}>"

    return ddl(tree)


def extract_fields(df: DataFrame, doc: str, fields: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Add typed columns for `fields` = {name: (json path, kind)} read from variant column
    `doc`. Kinds: 'long' / 'int' (a JSON integer; quoted numbers, fractions and overflow are
    bad), 'string' (any non-null value, kept exactly), 'date' (YYYY-MM-DD, a real calendar
    day) and 'instant' (see INSTANT_PATTERN)."""
    names = list(fields)
    found = df.select("*", F.try_variant_get(F.col(doc), "$", _shape(path for path, _ in fields.values())).alias("__found"))
    nodes = found.select(*df.columns, *[F.col(f"__found.{path.removeprefix('$.')}").alias(f"{n}__node") for n, (path, _) in fields.items()])
    typed = nodes.select(
        "*", *[F.schema_of_variant(F.col(f"{n}__node")).alias(f"{n}__type") for n in names]
    )

    raw = []
    for n, (_, kind) in fields.items():
        node, jtype = F.col(f"{n}__node"), F.col(f"{n}__type")
        if kind == "long":
            value = F.when(jtype == "BIGINT", F.try_variant_get(node, "$", "bigint"))
        elif kind == "int":
            value = F.when(jtype == "BIGINT", F.try_variant_get(node, "$", "int"))
        elif kind == "string":
            value = F.try_variant_get(node, "$", "string")
        elif kind in ("date", "instant"):
            value = F.when(jtype == "STRING", F.try_variant_get(node, "$", "string"))
        else:
            raise ValueError(f"unknown field kind {kind!r}")
        raw.append(value.alias(f"{n}__raw"))
    with_raw = typed.select("*", *raw)

    parsed = []
    for n, (_, kind) in fields.items():
        r = F.col(f"{n}__raw")
        if kind == "date":
            value = F.when(F.regexp_like(r, F.lit(DATE_PATTERN)), F.try_to_date(r, "yyyy-MM-dd"))
        elif kind == "instant":
            value = parse_instant(r)
        else:
            value = r
        parsed.append(value.alias(f"{n}__value"))
    with_values = with_raw.select("*", *parsed)

    out = []
    for n in names:
        node, value = F.col(f"{n}__node"), F.col(f"{n}__value")
        state = (
            F.when(node.isNull(), F.lit("missing"))
            .when(F.is_variant_null(node), F.lit("null"))
            .when(value.isNotNull(), F.lit("ok"))
            .otherwise(F.lit("bad"))
        )
        out.extend([value.alias(n), state.alias(f"{n}__state")])
    return with_values.select(*df.columns, *out)


def ok(name: str) -> Column:
    """Whether a field is well formed: only then it has a value. States that nothing else asks for are not computed."""
    return F.col(name).isNotNull()


def bad(name: str) -> Column:
    return F.col(f"{name}__state") == "bad"


def present(name: str) -> Column:
    return F.col(f"{name}__state") != "missing"


def whole_documents(df: DataFrame, body: str, doc: str) -> DataFrame:
    """`df` with the JSON document that makes up the whole text `body` as the variant column `doc`; null if
    there is none.

    The parser stops after the first complete value, so the text is parsed as the first element of
    an array whose second element is a mark that the text cannot foresee. Anything behind the
    document displaces the mark. Mark and array are columns of their own, so that each text is hashed
    and parsed once."""
    marked = df.withColumn("__mark", F.sha2(F.col(body), 256))
    parsed = marked.withColumn("__wrapped", F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(',"'), F.col("__mark"), F.lit('"]'))))
    whole = F.try_variant_get("__wrapped", "$[1]", "string") == F.col("__mark")
    return parsed.select(*df.columns, F.when(whole, F.variant_get("__wrapped", "$[0]", "variant")).alias(doc))


def object_root(body: Column) -> Column:
    """True when valid JSON text has an object at its root."""
    return F.startswith(F.ltrim(body, F.lit(" \t\n\r")), F.lit("{"))

"""Bronze: landing records parsed under pinned schemas, with rescue.

JSON feeds are parsed in the JVM to a string map, so that every known field
keeps its text byte for byte (a JSON number becomes its text), unknown keys
and ill-typed values land in ``_rescued`` and lines that are not exactly one
JSON object keep their text in ``_corrupt_record``.

The marketing CSV feed binds the fields of every data line to the header of
its own file (line 0), so files written under drifted headers do not shift
columns silently.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custodian.functions import (is_single_json_object, json_map, once, parse_iso_utc, split_csv_line,
                                 unique_members)
from custodian.session import stored


@dataclass(frozen=True)
class JsonSpec:
    """Pinned schema of a JSON-lines feed.

    ``fields`` are top-level text fields, ``timestamps`` top-level instants in
    ``YYYY-MM-DDTHH:MM:SS[.f]Z`` form and ``structs`` nested objects with their
    text members.  ``order`` is the output column order of the data columns.
    """

    fields: tuple[str, ...]
    timestamps: tuple[str, ...] = ()
    structs: dict[str, tuple[str, ...]] = field(default_factory=dict)
    order: tuple[str, ...] = ()

    def columns(self) -> tuple[str, ...]:
        return self.order or (*self.fields, *self.timestamps, *self.structs)

    def schema(self) -> T.StructType:
        out = []
        for name in self.columns():
            if name in self.timestamps:
                out.append(T.StructField(name, T.TimestampType()))
            elif name in self.structs:
                out.append(T.StructField(name, T.StructType(
                    [T.StructField(m, T.StringType()) for m in self.structs[name]])))
            else:
                out.append(T.StructField(name, T.StringType()))
        return T.StructType(out)

    def known_paths(self) -> list[str]:
        paths = list(self.columns())
        for name, members in self.structs.items():
            paths += [f"{name}.{m}" for m in members]
        return paths


CRM_SPEC = JsonSpec(
    fields=("account_id", "country_code", "addr_line1", "city", "postal"),
    timestamps=("updated_at",),
    structs={"contact": ("contact_id", "first_name", "last_name", "email",
                         "primary_phone", "phone_primary")},
    order=("account_id", "contact", "updated_at", "country_code", "addr_line1", "city", "postal"),
)

SUPPORT_SPEC = JsonSpec(
    fields=("ticket_id", "account_id", "requester_email", "priority", "csat", "text", "merge_ref"),
    timestamps=("created_at",),
    order=("ticket_id", "account_id", "requester_email", "priority", "csat", "created_at",
           "text", "merge_ref"),
)

# Canonical marketing columns, in file order.
MARKETING_COLUMNS = ("lead_id", "email", "first_name", "last_name", "country_code", "region",
                     "utm_campaign", "created_at")

# Header names used by the marketing feed in different months, per canonical column.
MARKETING_SYNONYMS = {
    "lead_id": ("lead_id", "lead_key", "lid"),
    "email": ("email", "Email", "email_address"),
    "first_name": ("first_name", "FirstName", "fname"),
    "last_name": ("last_name", "LastName", "lname"),
    "country_code": ("country_code", "Country", "country"),
    "region": ("region", "Region", "REGION"),
    "utm_campaign": ("utm_campaign", "utm", "utmCampaign"),
    "created_at": ("created_at", "CreatedDate", "created"),
}


def _as_json_text(value: Column) -> Column:
    """Rescued value: strings as they are, JSON null as the text null."""
    return F.coalesce(value, F.lit("null"))


def _unknown_entries(members: Column, known: list[str], prefix: str) -> Column:
    known_arr = F.array(*[F.lit(k) for k in known]) if known else F.array().cast("array<string>")
    unknown = F.map_filter(members, lambda k, v: ~F.array_contains(known_arr, k))
    unknown = F.transform_values(unknown, lambda k, v: _as_json_text(v))
    if prefix:
        unknown = F.transform_keys(unknown, lambda k, v: F.concat(F.lit(prefix), k))
    return unknown


def _struct_of(names: tuple[str, ...]) -> Callable[[Column], Column]:
    return lambda m: F.when(m.isNotNull(), F.struct(*[m[n].alias(n) for n in names]))


def parse_json_fields(parsed: DataFrame, spec: JsonSpec) -> tuple[dict[str, Column], Column]:
    """Data columns and ``_rescued`` from a frame holding ``__ok`` and ``__top``.

    ``__top`` is the line's top-level string map (NULL for a corrupt line).
    """
    top = F.col("__top")
    data: dict[str, Column] = {}
    parts = [_unknown_entries(top, list(spec.columns()), "")]
    for name in spec.fields:
        data[name] = top[name]
    for name in spec.timestamps:
        text = top[name]
        parsed_ts = parse_iso_utc(text)
        data[name] = parsed_ts
        parts.append(F.when(text.isNotNull() & parsed_ts.isNull(),
                            F.create_map(F.lit(name), text)))
    for name, members in spec.structs.items():
        inner = F.col(f"__{name}")
        data[name] = once(inner, _struct_of(members))
        parts.append(_unknown_entries(inner, list(members), f"{name}."))
        parts.append(F.when(top[name].isNotNull() & inner.isNull(),
                            F.create_map(F.lit(name), top[name])))
    empty = F.create_map().cast("map<string,string>")
    rescued = F.map_concat(*[F.coalesce(p, empty) for p in parts])
    rescued = F.when(F.col("__ok") & (F.size(rescued) > 0), rescued)
    return data, rescued


def parse_json_lines(lines: DataFrame, spec: JsonSpec, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Bronze rows of a JSON-lines landing table, one per line.

    Parsing runs in stages (validity, top-level map, nested maps, fields) so
    that each line is parsed once per level rather than once per column.
    """
    staged = lines.select(*[F.col(k) for k in keep], "value",
                          is_single_json_object(F.col("value")).alias("__ok"))
    staged = staged.withColumn("__top", F.when(F.col("__ok"), json_map(F.col("value"))))
    staged = staged.withColumn("__top", unique_members(F.col("__top")))
    for name in spec.structs:
        text = F.col("__top")[name]
        staged = staged.withColumn(f"__{name}", once(text, lambda t: F.when(t.startswith("{"), json_map(t))))
        staged = staged.withColumn(f"__{name}", unique_members(F.col(f"__{name}")))
    data, rescued = parse_json_fields(staged, spec)
    schema = spec.schema()
    cols = [data[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    return staged.select(*cols, *[F.col(k) for k in keep], rescued.alias("_rescued"),
                         F.when(~F.col("__ok"), F.col("value")).alias("_corrupt_record"))


def bronze_crm(lines: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """CRM contacts: account_id, contact struct, updated_at, address fields."""
    return parse_json_lines(lines, CRM_SPEC, keep)


def bronze_support(lines: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Support tickets under their pinned schema."""
    return parse_json_lines(lines, SUPPORT_SPEC, keep)


def csv_headers(lines: DataFrame) -> DataFrame:
    """Header of every file: line 0, split into names."""
    return (lines.filter(F.col("line_no") == 0)
            .select("source_file", split_csv_line(F.col("value")).alias("_header")))


def with_file_header(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 0) with their file's header names and split fields.

    Headers are one row per file.  They are written first: Spark then knows that
    they are small and broadcasts them, in place of shuffling all lines by file.
    """
    headers = stored(spare_fields(csv_headers(lines)), "marketing_headers")
    data = lines.filter(F.col("line_no") > 0)
    return (data.join(headers, "source_file", "left")
            .withColumn("_fields", split_csv_line(F.col("value"))))


def _bind(names: tuple[str, ...]) -> Column:
    """Field of the first header position whose name is in ``names``; NULL if none."""
    header, fields = F.col("_header"), F.col("_fields")
    # array_position is 1-based and 0 when absent; least() skips the NULLs.
    found = [F.when(F.array_position(header, F.lit(n)) > 0, F.array_position(header, F.lit(n)))
             for n in names]
    pos = F.least(*found) if len(found) > 1 else found[0]
    return F.when(pos.isNotNull() & (pos <= F.size(fields)), F.element_at(fields, pos.cast("int")))


def spare_fields(headers: DataFrame) -> DataFrame:
    """Add ``_spare`` and ``_places`` to rows with a ``_header``.

    ``_places`` has the position of each canonical column, -1 without one.  ``_spare`` has
    (pos, key) of the fields that lines under the header rescue: those whose name is not
    canonical; without a name, or with one that comes again later in the header, as _c<pos>.
    Both are the same for all lines of a file, so they are worked out on headers and joined
    to the lines.
    """
    header = F.col("_header")
    canonical = F.array(*[F.lit(c) for c in MARKETING_COLUMNS])

    def again(name: Column, i: Column) -> Column:
        return F.coalesce(F.array_contains(F.slice(header, i + 2, F.size(header)), name), F.lit(False))

    keys = F.transform(header, lambda name, i: F.struct(
        i.alias("pos"), F.when((name != "") & (F.array_contains(canonical, name) | ~again(name, i)), name)
        .otherwise(F.concat(F.lit("_c"), i.cast("string"))).alias("key")))
    places = F.array(*[(F.array_position(header, F.lit(c)) - 1).cast("int") for c in MARKETING_COLUMNS])
    return headers.select("*", F.filter(keys, lambda e: ~F.array_contains(canonical, e["key"])).alias("_spare"),
                          places.alias("_places"))


def _rescued_fields() -> Column:
    """The fields named by ``_spare`` and, as _c<pos>, those beyond the header's end; NULL if none."""
    fields, spare = F.col("_fields"), F.col("_spare")
    none = F.array().cast("array<struct<key:string,value:string>>")
    named, found = F.size(F.coalesce("_header", F.array().cast("array<string>"))), F.size(fields)

    def entry(key: Column, pos: Column) -> Column:
        return F.struct(key.alias("key"), F.get(fields, pos).alias("value"))

    under = F.transform(F.filter(spare, lambda s: s["pos"] < found), lambda s: entry(s["key"], s["pos"]))
    beyond = F.transform(F.sequence(named, found - 1), lambda i: entry(F.concat(F.lit("_c"), i.cast("string")), i))
    kept = F.concat(F.coalesce(under, none), F.when(found > named, beyond).otherwise(none))
    # Without a canonical name in the header, full lines are rescued as they are, which is much faster.
    return (F.when((found == named) & (F.size(spare) == named), F.map_from_arrays(spare["key"], fields))
            .when((found > named) | (F.get(spare, F.lit(0))["pos"] < found), F.map_from_entries(kept)))


def bind_marketing(bound: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Canonical columns and ``_rescued`` from lines carrying ``_fields`` and what ``spare_fields`` gives."""
    cols = [F.get("_fields", F.get("_places", F.lit(i))).alias(c) for i, c in enumerate(MARKETING_COLUMNS)]
    return bound.select(*cols, *[F.col(k) for k in keep], _rescued_fields().alias("_rescued"))


def bronze_marketing(lines: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Marketing leads with fields bound by exact canonical header names."""
    return bind_marketing(with_file_header(lines), keep)


def repaired_marketing_fields(lines: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """Marketing leads with fields bound through each month's header synonyms."""
    return bind_repaired(with_file_header(lines), keep)


def bind_repaired(bound: DataFrame, keep: tuple[str, ...] = ("dt",)) -> DataFrame:
    """The same from lines carrying ``_header`` and ``_fields``."""
    cols = [_bind(MARKETING_SYNONYMS[c]).alias(c) for c in MARKETING_COLUMNS]
    return bound.select(*cols, *[F.col(k) for k in keep])


BILLING_BRONZE_COLUMNS = ("account_id", "first_name", "last_name", "email", "domain", "phone",
                          "city", "country_code", "customer_key", "invoice_id", "amount",
                          "currency", "status", "invoice_date", "addr_line1", "postal")


def bronze_billing(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Billing rows as landed, without the landing bookkeeping columns."""
    return rows.select(*BILLING_BRONZE_COLUMNS, *keep)


def stamp_ingestion(df: DataFrame, kind: str = "date", as_of=None,
                    column: str = "ingestion_date") -> DataFrame:
    """Add the load date (bronze) or load timestamp (silver, linkage)."""
    if as_of is not None:
        value = F.lit(as_of).cast("date" if kind == "date" else "timestamp")
    else:
        value = F.current_date() if kind == "date" else F.current_timestamp()
    return df.withColumn(column, value)

"""Landed policy files: read them as numbered lines, then parse lines into records.

Landing files are read as text and every line keeps its file and 1-based line
number, so a rejected or malformed record can be traced back to its delivery.
Parsing works on a DataFrame of ``(file_path, line_no, line)``, whether it came
from files or from a table of landed lines, and runs entirely inside Spark SQL
functions.

JSON: a line is a record when it is exactly one JSON object. Spark's JSON readers
accept trailing text after the first value, so the check parses the line wrapped
as ``[line]`` (one element, an object) and as ``{"_": line}``. A line that only looks
complete because it ends early with ``]`` or ``}`` cannot pass both, since the next
character would have to be both at once. All-space lines are skipped; any other
line that is not one object is a malformed record whose fields are all NULL.

CSV: line 1 of each file is its header; fields are matched to header names within
their own file; a line whose field count differs from its header is malformed.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.rules import variant_is_number, variant_text
from quayside.session import stored

LINE_COLUMNS = ("file_path", "line_no", "line")

# Fields of a landed policy JSON record and the Spark type each is read as.
JSON_TEXT_FIELDS = ("policy_number", "driver_age", "plate_number")
CORRUPT_COLUMN = "_corrupt_record"

# Header names of the landed CSV exports, read as text.
CSV_FIELDS = ("policy_number", "driver_age", "plate_number", "broker_code", "premium", "start_date", "remarks")


# ---------------------------------------------------------------- files to lines


def _root_uri(root: str) -> str:
    if "://" in root or root.startswith("file:"):
        return root.rstrip("/") + "/"
    return "file:" + os.path.abspath(root).rstrip("/") + "/"


def read_text_lines(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Every line of every file below ``path`` as ``(file_path, line_no, line)``.

    Lines split on ``\\n`` only. ``file_path`` is relative to ``root`` when given.
    Line numbers are computed without shuffling the lines: each file split is read
    in order, so a line's position is the number of lines in the file's earlier
    splits plus its offset within its own split. The files are scanned once: lines are
    stored with their split and position, because another scan may split files
    differently when executors have come or gone in between.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path).select(*raw_line_columns())
    return number_lines(raw, root)


def raw_line_columns() -> list[Column]:
    """Columns a text scan carries for :func:`number_lines`."""
    return [
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    ]


def number_lines(raw: DataFrame, root: str | None = None) -> DataFrame:
    """Give each line of a text scan ``(_file, _block, line)`` its file path and line number.

    ``raw`` must come straight from a file scan, whose tasks read each split in order.
    """
    raw = stored(raw.withColumn("_pos", F.monotonically_increasing_id()), "lines")
    splits = raw.groupBy("_file", "_block").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    splits = splits.select("_file", "_block", "_first", F.coalesce(before, F.lit(0)).alias("_before"))
    numbered = raw.join(splits, ["_file", "_block"], "inner")
    decoded = F.url_decode(F.replace(F.col("_file"), F.lit("+"), F.lit("%2B")))
    if root is not None:
        prefix = _root_uri(root)
        decoded = F.when(decoded.startswith(prefix), F.substring(decoded, len(prefix) + 1, 1 << 30)).otherwise(decoded)
    line_no = (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("int")
    return numbered.select(decoded.alias("file_path"), line_no.alias("line_no"), "line")


# ---------------------------------------------------------------- columns of a source


def column_spellings(names: Iterable[str], taken: Iterable[str] = ()) -> dict[str, list[str]]:
    """A column for each field name, with every spelling that fills it.

    Spark tells columns apart without regard to case, so names that differ only in case share
    one. A name already ``taken`` gets an underscore in front.
    """
    taken = {name.lower() for name in taken}
    together: dict[str, list[str]] = {}
    for name in sorted(set(names)):
        together.setdefault(name.lower(), []).append(name)
    columns = {}
    for spellings in together.values():
        column = spellings[0]
        while column.lower() in taken:
            column = f"_{column}"
        taken.add(column.lower())
        columns[column] = spellings
    return columns


def _first_present(values: Sequence[Column]) -> Column:
    return values[0] if len(values) == 1 else F.coalesce(*values)


def _declared(schema: str | T.StructType) -> dict[str, T.DataType]:
    fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name: field.dataType for field in fields}


# ---------------------------------------------------------------- JSON lines


def is_blank(line: Column) -> Column:
    """Empty or only U+0020 spaces."""
    return F.trim(line) == F.lit("")


def json_object_variant(line: Column) -> Column:
    """The line parsed as a variant when it is exactly one JSON object, else NULL.

    Of a key that the object repeats, the last value counts.
    """
    as_array = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    closes_as_field = F.try_parse_json(F.concat(F.lit('{"_":'), line, F.lit("}"))).isNotNull()
    single = F.try_variant_get(as_array, "$[1]", "variant").isNull()
    first = F.try_variant_get(as_array, "$[0]", "variant")
    is_object = F.startswith(F.schema_of_variant(first), F.lit("OBJECT"))
    parsed = F.when(closes_as_field & single & F.coalesce(is_object, F.lit(False)), first)
    return F.coalesce(parsed, _object_with_repeated_keys(line))


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _object_with_repeated_keys(line: Column) -> Column:
    """As :func:`json_object_variant`, for objects that repeat a key, which can't be parsed as a variant at once."""
    objects = F.from_json(F.concat(F.lit("["), line, F.lit("]")), "array<map<string,variant>>", _STRICT_JSON)
    as_field = F.from_json(F.concat(F.lit('{"_":'), line, F.lit("}")), "map<string,map<string,variant>>", _STRICT_JSON)
    entries = F.map_entries(F.element_at(as_field, F.lit("_")))
    keys = F.transform(entries, lambda entry: entry["key"])
    last = F.filter(entries, lambda entry, i: ~F.array_contains(F.slice(keys, i + 2, F.size(keys)), entry["key"]))
    return F.when((F.size(objects) == 1) & (F.size(as_field) == 1) & (F.size(last) > 0), F.to_variant_object(F.map_from_entries(last)))


def variant_kind(v: Column) -> Column:
    """'number', 'string' or 'other' for a present JSON value; NULL for JSON null or absent."""
    t = F.schema_of_variant(v)
    return (
        F.when(v.isNull() | (t == F.lit("VOID")), F.lit(None).cast("string"))
        .when(variant_is_number(v), F.lit("number"))
        .when(t == F.lit("STRING"), F.lit("string"))
        .otherwise(F.lit("other"))
    )


def _field(v: Column, path: str) -> Column:
    """A JSON value by path; JSON null and absent keys both give NULL."""
    x = F.try_variant_get(v, path, "variant")
    return F.when(~F.is_variant_null(x), x)


def _integer(v: Column, path: str) -> Column:
    x = _field(v, path)
    return F.when(F.schema_of_variant(x) == F.lit("BIGINT"), F.try_variant_get(x, "$", "bigint"))


def _number(v: Column, path: str) -> Column:
    x = _field(v, path)
    return F.when(variant_is_number(x), F.try_variant_get(x, "$", "double"))


def _string_array(v: Column, path: str) -> Column:
    x = _field(v, path)
    t = F.schema_of_variant(x)
    return F.when(t.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.try_variant_get(x, "$", "array<string>"))


def json_records(lines: DataFrame) -> DataFrame:
    """Parse landed JSON lines into policy records with a declared schema.

    One row per non-blank line: ``file_path``, ``line_no``; ``policy_number``,
    ``driver_age`` and ``plate_number`` as the JSON values they were sent as (variant:
    a number stays a number and an age sent as text stays text, so rules judge each
    the way it arrived); ``driver`` (age and licence years when integers),
    ``premium`` (when a number), ``coverages`` (when an array of strings),
    ``remarks`` and ``_corrupt_record`` (the raw line of a malformed record, whose
    other fields are all NULL). Absent keys and JSON null give NULL.
    """
    v = json_object_variant(F.col("line"))
    parsed = lines.filter(~is_blank(F.col("line"))).select("file_path", "line_no", "line", v.alias("_v"))
    obj = F.col("_v")
    return parsed.select(
        "file_path", "line_no",
        *[_field(obj, f"$.{name}").alias(name) for name in JSON_TEXT_FIELDS],
        F.when(F.startswith(F.schema_of_variant(_field(obj, "$.driver")), F.lit("OBJECT")), F.struct(
            _integer(obj, "$.driver.age").alias("age"),
            _integer(obj, "$.driver.licence_years").alias("licence_years"),
        )).alias("driver"),
        _number(obj, "$.premium").alias("premium"),
        _string_array(obj, "$.coverages").alias("coverages"),
        variant_text(_field(obj, "$.remarks")).alias("remarks"),
        F.when(obj.isNull(), F.col("line")).alias(CORRUPT_COLUMN),
    )


def json_table(lines: DataFrame, schema: str | T.StructType | None = None, fields: Iterable[str] = ()) -> DataFrame:
    """Landed JSON lines with one column for every key that any of them has.

    Values stay the JSON values that were sent (variant): text stays text, numbers numbers.
    With a ``schema`` there are only its columns, in its types, and no search for keys; a value
    that doesn't fit is NULL. ``fields`` are columns to have even if no line holds them. Columns
    of ``lines`` beside ``line`` come first, ``_corrupt_record`` (the raw line of a malformed
    record, whose fields are all NULL) last. Blank lines are skipped.
    """
    carried = [name for name in lines.columns if name != "line"]
    objects = lines.where(~is_blank(F.col("line"))).select(*carried, json_object_variant(F.col("line")).alias("_object"), "line")
    objects = objects.select(*carried, "_object", F.when(F.col("_object").isNull(), F.col("line")).alias(CORRUPT_COLUMN))
    values = F.col("_object").try_cast("map<string,variant>")
    types = _declared(schema) if schema else {}
    if not schema:
        objects = stored(objects, "records")
        keys = objects.select(F.explode(F.map_keys(values)).alias("key")).distinct()
        fields = [*fields, *(row.key for row in keys.toLocalIterator())]
    columns = column_spellings(types or fields, [*carried, CORRUPT_COLUMN])

    def value(name: str) -> Column:
        sent = F.try_element_at(F.col("_values"), F.lit(name))
        return F.when(~F.is_variant_null(sent), F.try_variant_get(sent, "$", types[name].simpleString()) if types else sent)

    return objects.withColumn("_values", values).select(
        *carried, *(_first_present([value(name) for name in names]).alias(column) for column, names in columns.items()), CORRUPT_COLUMN)


def malformed_json_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not exactly one JSON object, unchanged."""
    bad = ~is_blank(F.col("line")) & json_object_variant(F.col("line")).isNull()
    return lines.filter(bad).select("file_path", "line_no", "line")


def landing_date(file_path: Column) -> Column:
    """The ``YYYY-MM-DD`` folder of a landing file path, as a date."""
    return F.try_to_date(F.regexp_extract(file_path, r"(^|/)(\d{4}-\d{2}-\d{2})/", 2), "yyyy-MM-dd")


def json_field_types(lines: DataFrame) -> DataFrame:
    """Per landing date and top-level key: the type a fresh schema inference gives.

    'bigint' when every non-null value is an integer, 'double' when all are numbers
    and one is not an integer, 'boolean', 'struct' or 'array' when all values are of
    that kind, else 'string' (strings, mixed kinds or only nulls).
    """
    v = json_object_variant(F.col("line"))
    objects = lines.filter(~is_blank(F.col("line"))).select(
        landing_date(F.col("file_path")).alias("landing_date"),
        v.try_cast("map<string,variant>").alias("_obj"),
        F.from_json(F.col("line"), "map<string,string>").alias("_raw"),
    ).filter(F.col("_obj").isNotNull())
    fields = objects.select("landing_date", "_raw", F.explode("_obj").alias("field", "_val"))
    t = F.schema_of_variant(F.col("_val"))
    raw = F.element_at(F.col("_raw"), F.col("field"))
    kind = (
        F.when(t == F.lit("VOID"), F.lit(None).cast("string"))
        .when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL"),
              F.when(raw.rlike(r"^-?[0-9]+$"), F.lit("integer")).otherwise(F.lit("fraction")))
        .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("struct"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )
    kinds = fields.select("landing_date", "field", kind.alias("kind")).groupBy("landing_date", "field").agg(
        F.collect_set("kind").alias("kinds")
    )
    k = F.col("kinds")
    numbers_only = F.size(F.array_except(k, F.array(F.lit("integer"), F.lit("fraction")))) == 0
    inferred = (
        F.when(F.size(k) == 0, F.lit("string"))
        .when(numbers_only & F.array_contains(k, F.lit("fraction")), F.lit("double"))
        .when(numbers_only, F.lit("bigint"))
        .when(F.size(k) == 1, F.element_at(k, 1))
        .otherwise(F.lit("string"))
    )
    return kinds.select("landing_date", "field", inferred.alias("inferred_type"))


# ---------------------------------------------------------------- CSV lines

# A field after its comma: quoted text with doubled quotes and what follows it, or anything up
# to the next comma. Nothing is tried twice, so long lines with many quotes stay fast.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*+|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line: quotes removed, a doubled quote read as one, an
    empty unquoted field NULL, spaces kept."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = f.startswith(F.lit('"')) & f.endswith(F.lit('"')) & (F.length(f) >= 2)
        inner = F.replace(F.substr(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).when(f == F.lit(""), F.lit(None).cast("string")).otherwise(f)

    return F.transform(parts, unquote)


def csv_header(line: Column) -> Column:
    """The column names of a header line: a field without a name is called by its place
    (``_c0``, ``_c1``, ...), and names that a header repeats get theirs at the end."""
    names = csv_fields(line)

    def named(name: Column, place: Column) -> Column:
        repeated = F.size(F.filter(names, lambda other: other == name)) > 1
        return F.when(name.isNull(), F.concat(F.lit("_c"), place)).when(repeated, F.concat(name, place)).otherwise(name)

    return F.transform(names, named)


def csv_table(lines: DataFrame, schema: str | T.StructType | None = None, fields: Iterable[str] = ()) -> DataFrame:
    """Landed CSV lines with one text column for every name in any file's header.

    With a ``schema`` there are only its columns, in its types; a value that doesn't fit is
    NULL. ``fields`` are columns to have even if no header holds them.
    """
    types = _declared(schema) if schema else {}
    if not schema:
        names = lines.where(F.col("line_no") == 1).select(F.explode(csv_header(F.col("line"))).alias("name")).distinct()
        fields = [*fields, *(row.name for row in names.toLocalIterator())]
    records = csv_records(lines, column_spellings(types or fields, ["file_path", "line_no", "malformed"]))
    return records.withColumns({name: F.col(f"`{name}`").try_cast(kind) for name, kind in types.items() if name in records.columns})


def csv_records(lines: DataFrame, columns: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """Parse landed CSV lines into records matched by header name per file.

    One row per non-empty data line: ``file_path``, ``line_no``, one text column per entry
    of ``columns``, which maps it to its names in headers (NULL when the file has none of
    them), and ``malformed`` (the field count differs from the header; then every field is
    NULL). Without ``columns``, those of the policy exports; of a repeated header name the
    first field counts.
    """
    names = csv_header if columns else csv_fields
    headers = lines.filter(F.col("line_no") == 1).select("file_path", names(F.col("line")).alias("_header"))
    data = lines.filter((F.col("line_no") > 1) & (F.col("line") != F.lit(""))).select(
        "file_path", "line_no", csv_fields(F.col("line")).alias("_fields")
    )
    joined = data.join(headers, "file_path", "left")
    malformed = F.coalesce(F.size("_fields") != F.size("_header"), F.lit(True))
    out = [F.col("file_path"), F.col("line_no")]
    for column, names in (columns or {name: [name] for name in CSV_FIELDS}).items():
        places = [F.array_position(F.col("_header"), F.lit(name)).cast("int") for name in names]
        found = [F.when(~malformed & (pos > 0), F.element_at(F.col("_fields"), F.greatest(pos, F.lit(1)))) for pos in places]
        out.append(_first_present(found).alias(column))
    out.append(malformed.alias("malformed"))
    return joined.select(*out)


#: How text of a type must look, spaces around it aside.
_TYPED_TEXT = {"bigint": r"^[+-]?[0-9]+\z", "double": r"^[+-]?[0-9]+(\.[0-9]+)?\z", "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"}


def csv_typed_records(lines: DataFrame, schema: str | T.StructType) -> DataFrame:
    """Landed CSV lines with the columns of ``schema`` (bigint, double or date) in their types.

    One row per non-empty data line: ``file_path``, ``line_no``, the declared columns (NULL if absent,
    blank or not of the type), ``other_fields`` (all other columns of the file by name, as sent),
    ``misfits`` (text of declared columns that isn't of the type), ``malformed`` and
    ``malformed_line`` (the whole line if its field count differs from the header's; then it has no
    fields). Of a repeated header name the first field counts; a column without a name is called ``''``.
    """
    types = {name: kind.simpleString() for name, kind in _declared(schema).items()}
    unknown = sorted(set(types.values()) - set(_TYPED_TEXT))
    if unknown:
        raise ValueError(f"unsupported types: {', '.join(unknown)}")
    names = F.transform(csv_fields(F.col("line")), lambda name: F.coalesce(name, F.lit("")))
    headers = lines.where(F.col("line_no") == 1).select("file_path", names.alias("_names"))
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).withColumn("_values", csv_fields(F.col("line")))
    joined = data.join(headers, "file_path", "left").withColumn("malformed", F.coalesce(F.size("_values") != F.size("_names"), F.lit(True)))
    named = F.arrays_zip(F.col("_names").alias("name"), F.col("_values").alias("value"))
    first = F.filter(named, lambda field, i: field["value"].isNotNull() & (F.array_position("_names", field["name"]) == i + 1))
    none = F.create_map().cast("map<string,string>")
    fields = joined.withColumn("_fields", F.when(F.col("malformed"), none).otherwise(F.map_from_entries(first)))
    value = {name: F.trim(F.element_at("_fields", F.lit(name))) for name in types}
    typed = {name: F.when(value[name].rlike(_TYPED_TEXT[kind]), value[name].try_cast(kind)) for name, kind in types.items()}
    wrong = F.array_compact(F.array(*[F.when((value[name] != "") & typed[name].isNull(), F.lit(name)) for name in types]))
    return fields.select(
        "file_path", "line_no", *[column.alias(name) for name, column in typed.items()],
        F.map_filter("_fields", lambda name, _: ~name.isin(*types)).alias("other_fields"),
        F.map_filter("_fields", lambda name, _: F.array_contains(wrong, name)).alias("misfits"),
        "malformed", F.when(F.col("malformed"), F.col("line")).alias("malformed_line"))


def csv_header_names(lines: DataFrame) -> DataFrame:
    """Distinct header names over all files, one row each."""
    return lines.filter(F.col("line_no") == 1).select(F.explode(csv_fields(F.col("line"))).alias("name")).distinct()


def csv_header_layout(lines: DataFrame) -> DataFrame:
    """Per landing date and header name: files carrying it and its 1-based positions,
    and whether either differs from the previous landing date present in the data."""
    headers = lines.filter(F.col("line_no") == 1).select(
        landing_date(F.col("file_path")).alias("landing_date"), "file_path",
        F.posexplode(csv_fields(F.col("line"))).alias("pos", "column_name"),
    ).filter(F.col("landing_date").isNotNull() & F.col("column_name").isNotNull())
    per_day = headers.groupBy("landing_date", "column_name").agg(
        F.count_distinct("file_path").alias("files"),
        F.array_sort(F.collect_set((F.col("pos") + 1).cast("int"))).alias("positions"),
    )
    dates = per_day.select("landing_date").distinct().withColumn(
        "previous_date", F.lag("landing_date").over(Window.orderBy("landing_date")))
    previous = per_day.select(F.col("landing_date").alias("previous_date"), "column_name",
                              F.col("positions").alias("previous_positions"))
    joined = per_day.join(dates, "landing_date").join(previous, ["previous_date", "column_name"], "left")
    changed = F.col("previous_date").isNotNull() & (
        F.col("previous_positions").isNull() | (F.col("previous_positions") != F.col("positions")))
    return joined.select("landing_date", "column_name", "files", "positions", changed.alias("changed"))

"""Read keyword rules from JSON settings files and manage versions of the rule table.

A settings file is a JSON object. Each key that names a rule set maps to ``{keyword: label}``, or
``{keyword: {brand: manufacturer}}`` for brands, and keyword order determines priority. Other keys,
which include database credentials, are never extracted into any column.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    make_valid_utf8,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructType

from shelfspark.functions.evaluation import evaluate_once
from shelfspark.functions.json_values import as_text, parse, serialize
from shelfspark.functions.portions import map_in_chunks
from shelfspark.schemas import BRAND_RULES, KEYWORD_RULES_SCHEMA, RULESETS
from shelfspark.sources.commits import CommitLog
from shelfspark.sources.files import write_files
from shelfspark.storage import (
    finish_interrupted_moves,
    make_folder,
    list_partition_numbers,
    publish_once,
)

_PARSED_SCHEMA = (
    StructType()
    .add("problem", StringType())
    .add("entries", ArrayType(KEYWORD_RULES_SCHEMA.toNullable()))
)
_FILE_PREFIX = "settings-"
_CONTENT_AS_TEXT = (
    "trim(LEADING '\ufeff' FROM try_validate_utf8(string(content))) AS content"
)

# Parse files in chunks of about this size: rules use ten times as much memory as Python objects.
_CHUNK_BYTES = 2**18


def read_settings_files(spark: SparkSession, path: str) -> DataFrame:
    """Read settings files as ``rule_files`` rows; ``site`` is the file name without extension."""
    return spark.read.load(path, "binaryFile").selectExpr(
        "xxhash64(path) AS file_id",
        "regexp_extract(path, '([^/]*?)([.][^./]*)?$') AS site",
        "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS saved_at",
        _CONTENT_AS_TEXT,
    )


def parse_rule_files(files: DataFrame) -> DataFrame:
    """Replace ``content`` with parsed ``entries``, or with a ``problem`` if the file is invalid.

    ``entries`` lists every keyword in file order, with ``ruleset``, ``priority``, ``value`` and
    ``manufacturer``. A brand keyword uses its first brand/manufacturer pair, or a null value if it
    has none. ``problem`` is ``no_content``, ``not_json`` or ``wrong_shape``.
    """

    def parse_chunk(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(_parse_settings_file, contents.to_pylist()),
            to_arrow_type(_PARSED_SCHEMA),
        )

    @arrow_udf(_PARSED_SCHEMA)
    def parse_rules_udf(contents: pa.Array) -> pa.Array:
        return map_in_chunks(parse_chunk, contents, _CHUNK_BYTES)

    parsed = files.withColumn("content", parse_rules_udf(make_valid_utf8("content")))
    return parsed.withColumn("content", evaluate_once(col("content"))).selectExpr(
        "* EXCEPT (content)", "content.*"
    )


def append_rules(content: Column, rules: Column) -> Column:
    """Append an array of rule rows, in order, to a valid settings file; return indented UTF-8.

    Existing content and its order are preserved. Existing keywords are not overwritten, except that
    a brand keyword with no brand/manufacturer pair is filled in place. Null content returns null.
    """

    def append_to_settings(
        text: str | None, new_rules: list[dict] | None
    ) -> bytes | None:
        if text is None:
            return None
        settings = parse(text)
        for rule in new_rules or ():
            section = settings.setdefault(rule["ruleset"], {})
            value = rule["value"]
            if section.get(rule["keyword"], {}) == {}:
                brand_mapping = {value: rule["manufacturer"] or ""}
                section[rule["keyword"]] = (
                    brand_mapping if rule["ruleset"] == BRAND_RULES else value
                )
        return serialize(settings)

    @arrow_udf("BINARY")
    def append_rules_udf(contents: pa.Array, additions: pa.Array) -> pa.Array:
        return pa.array(
            map(
                append_to_settings,
                _iter_python_values(contents),
                _iter_python_values(additions),
            ),
            pa.binary(),
        )

    return append_rules_udf(make_valid_utf8(content), rules)


def apply_rule_changes(content: Column, before: Column, after: Column) -> Column:
    """Apply the rule diff between ``before`` and ``after`` to a settings file.

    Removed keywords are deleted. Added and relabelled keywords are upserted in ``after`` order:
    updated in place if present, otherwise appended to their rule set. Reordering alone is ignored,
    and all other content is preserved. Returns indented UTF-8, or null if any input is invalid.
    """

    def apply_diff(*texts: str | None) -> bytes | None:
        if any(error for error, _ in map(_parse_settings_file, texts)):
            return None
        settings, old_settings, new_settings = map(parse, texts)
        old_labels = _labels_by_keyword(old_settings)
        new_labels = _labels_by_keyword(new_settings)
        for ruleset, keyword in old_labels.keys() - new_labels.keys():
            settings.get(ruleset, {}).pop(keyword, None)
        for (ruleset, keyword), labels in new_labels.items():
            if labels != old_labels.get((ruleset, keyword)):
                settings.setdefault(ruleset, {})[keyword] = new_settings[ruleset][
                    keyword
                ]
        return serialize(settings)

    @arrow_udf("BINARY")
    def apply_diff_udf(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(apply_diff, *map(_iter_python_values, columns)), pa.binary()
        )

    return apply_diff_udf(*map(make_valid_utf8, (content, before, after)))


def write_settings_files(files: DataFrame, folder: str) -> str:
    """Write each ``site``'s binary ``content`` to its own JSON file and return the output path.

    The files are written as a new version in ``folder``, so manual edits are never overwritten.
    """
    spark = files.sparkSession
    finish_interrupted_moves(spark, folder)
    version = max(list_partition_numbers(spark, folder, "version"), default=0) + 1
    # URL-encode special characters, using = instead of %, so every site has a safe file name.
    encoded_site = "replace(replace(replace(url_encode(site), '.', '%2E'), '*', '%2A'), '+', '%20')"
    file_name = expr(
        f"'{_FILE_PREFIX}' || replace({encoded_site}, '%', '=') || '.json'"
    )

    def write(target: str) -> None:
        make_folder(spark, target)
        write_files(files, target, file_name, col("content"))

    publish_once(spark, f"{folder}/version={version}", write)
    return f"{folder}/version={version}"


def read_saved_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version in ``folder``, with any edits, as ``site``, ``bytes``, ``content``.

    Returns no rows if no version exists. ``content`` is null if the bytes are not valid UTF-8.
    """
    latest_paths = [
        f"{folder}/version={n}"
        for n in list_partition_numbers(spark, folder, "version")[-1:]
    ]
    files = spark.read.load(
        latest_paths, "binaryFile", pathGlobFilter=f"{_FILE_PREFIX}*.json"
    )
    # Spark returns no row for an empty file, but still lists it in inputFiles().
    file_names = pa.array(
        [uri.rpartition("/")[2] for uri in files.inputFiles()], pa.string()
    )
    contents = files.selectExpr("_metadata.file_name AS name", "content")
    encoded_site = f"regexp_extract(name, '^{_FILE_PREFIX}(.*)[.]json$')"
    return (
        spark.createDataFrame(pa.table({"name": file_names}))
        .join(contents.hint("merge"), "name", "left")
        .withColumn("content", expr("coalesce(content, X'')"))
        .withColumn("site", expr(f"url_decode(replace({encoded_site}, '=', '%'))"))
        .selectExpr("site", "content AS bytes", _CONTENT_AS_TEXT)
    )


def export_rules(rules: DataFrame, folder: str, site: str = "shared") -> str:
    """Export a rule table as a single editable settings file; see ``write_settings_files``."""
    sorted_rules = sort_array(collect_list(struct(*KEYWORD_RULES_SCHEMA.names)))
    content = append_rules(lit("{}"), col("rules")).alias("content")
    settings_df = rules.agg(sorted_rules.alias("rules")).select(
        lit(site).alias("site"), content
    )
    return write_settings_files(settings_df, folder)


def save_rules(rules: DataFrame, folder: str) -> int:
    """Save ``rules`` as the next version in ``folder`` and return the version number.

    Older versions are retained because reproducing a listing requires its original rules. Each
    version is an atomic commit, so readers never see partial data and writers never share a number.
    """
    sorted_rules = rules.select(*KEYWORD_RULES_SCHEMA.names).orderBy(
        "ruleset", "priority"
    )
    commit_log = CommitLog(rules.sparkSession, folder, "version")
    return commit_log.commit(
        lambda version: sorted_rules.write.parquet(version.path())
    ).number


def load_saved_rules(
    spark: SparkSession, folder: str, version: int | None = None
) -> DataFrame:
    """Load a version written by ``save_rules``, defaulting to the latest."""
    commit_log = CommitLog(spark, folder, "version")
    commit = commit_log.latest() if version is None else commit_log.find(version)
    if commit is None:
        raise FileNotFoundError(f"no such rules have been saved in {folder}")
    return spark.read.schema(KEYWORD_RULES_SCHEMA).parquet(commit.path())


def _iter_python_values(values: pa.Array) -> Iterator[object]:
    return (value.as_py() for value in values)


def _parse_settings_file(text: str | None) -> tuple[str | None, list[tuple] | None]:
    if text is None:
        return "no_content", None
    try:
        return None, [
            (*entry[:2], *map(as_text, entry[2:]))
            for entry in _iter_rule_entries(parse(text))
        ]
    except _SettingsSchemaError:
        return "wrong_shape", None
    except ValueError:
        return "not_json", None


def _labels_by_keyword(
    settings: object,
) -> dict[tuple[str, str], tuple[str, str | None]]:
    return {
        (ruleset, keyword): (value, manufacturer)
        for ruleset, _, keyword, value, manufacturer in _iter_rule_entries(settings)
        if value is not None
    }


class _SettingsSchemaError(Exception):
    """Raised when valid JSON does not match the settings file schema."""


def _iter_rule_entries(settings: object) -> Iterator[tuple]:
    for name, section in _get_validated_items(settings, object):
        if name in RULESETS:
            rules = _get_validated_items(section, dict if name == BRAND_RULES else str)
            for priority, (keyword, rule) in enumerate(rules, 1):
                pairs = (
                    _get_validated_items(rule, str)
                    if name == BRAND_RULES
                    else [(rule, None)]
                )
                value, manufacturer = pairs[0] if pairs else (None, None)
                yield name, priority, keyword, value, manufacturer


def _get_validated_items(obj: object, value_type: type) -> list[tuple]:
    if not (
        isinstance(obj, dict)
        and all(isinstance(value, value_type) for value in obj.values())
    ):
        raise _SettingsSchemaError
    return list(obj.items())

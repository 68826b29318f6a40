"""Protect deliveries: validate them, tokenize the accepted ones, verify row counts and write Parquet.

The number of Spark jobs is independent of the number of files and columns.
"""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, isnull, lit, size, when

from cardveil.errors import ConfigurationError, ValidationError
from cardveil.functions import names
from cardveil.functions.columns import sum_or_zero, union_all
from cardveil.operators import guards, records
from cardveil.operators.lookup import lookup_join
from cardveil.operators.tokenize import (
    TableTokenization,
    protected_schema,
    tokenize_table,
)
from cardveil.operators.tokenizer import Tokenizer
from cardveil.session import map_concurrently
from cardveil.settings import fits_broadcast
from cardveil.sources import parts, scratch, storage
from cardveil.sources.extracts import Extract, write_protected
from cardveil.sources.landing import Landing
from cardveil.sources.parts import DELIVERY
from cardveil.sources.policies import Policy
from cardveil.sources.reports import Reports
from cardveil.sources.scratch import stage

# Up to this many deliveries are selected with an IN filter, which lets the scan skip all others.
_MAX_NAMED_DELIVERIES = 256


class ValidationResults:
    """Per-delivery validation results, materialized once."""

    def __init__(self, results: DataFrame, **metrics: Column):
        accepted_rows = when(isnull("refusal"), col("rows_in"))
        staged = stage(
            results,
            "verdicts",
            refused=count("refusal"),
            leaking=count_if(size("leaking_columns") > 0),
            accepted_rows=sum_or_zero(accepted_rows),
            largest=F.max(accepted_rows),
            **metrics,
        )
        self.df = staged.df
        self.metrics = staged.metrics
        self.accepted = staged.df.filter("refusal is null")
        self.refused_count: int = staged.metrics["refused"]
        self.leaking_count: int = staged.metrics["leaking"]
        self.accepted_sizes = parts.WriteSizeBounds(
            staged.rows - self.refused_count,
            staged.metrics["accepted_rows"],
            staged.metrics["largest"] or 0,
        )

    def without_refused(
        self, df: DataFrame, reasons: Iterable[str] = guards.REJECTION_REASONS
    ) -> DataFrame:
        """Exclude rows from files that were rejected for any of the given reasons."""
        if not self.refused_count:
            return df
        rejected_files = self.df.filter(col("refusal").isin(*reasons)).select(
            "file_name"
        )
        return lookup_join(
            df, rejected_files, "file_name", self.refused_count, "left_anti"
        )

    def only_leaking(self, df: DataFrame) -> DataFrame:
        """Return only the rows from files in which a leak was detected."""
        leaking_files = self.df.filter(size("leaking_columns") > 0).select("file_name")
        return lookup_join(
            df, leaking_files, "file_name", self.leaking_count, "left_semi"
        )


class ProtectionResult(NamedTuple):
    """The protected rows of the accepted deliveries, and the validation result for every delivery."""

    rows: DataFrame
    verdicts: DataFrame


def require_private_store(tokenizer: Tokenizer, output_path: str) -> None:
    """Raise unless the tokenizer has a token store outside ``output_path``.

    Otherwise the key-token pairs would be lost or exposed to readers of the output.
    """
    if tokenizer.store is None:
        raise ConfigurationError(
            "writing protected data needs a tokenizer with a token store"
        )
    if storage.is_inside(tokenizer.store.spark, tokenizer.store.path, output_path):
        raise ConfigurationError(
            f"the token map holds raw numbers and must lie outside {output_path}"
        )


def filter_deliveries(
    extracts: Sequence[Extract], deliveries: DataFrame, max_count: int
) -> list[Extract]:
    """Filter the extracts to the given deliveries. ``max_count`` is an upper bound on the number of deliveries."""
    use_in_filter = max_count <= _MAX_NAMED_DELIVERIES and fits_broadcast(
        deliveries.sparkSession, max_count
    )
    delivery_keys = deliveries.select(DELIVERY).collect() if use_in_filter else []

    def filter_rows(extract: Extract) -> DataFrame:
        if use_in_filter:
            return extract.rows.filter(
                col("file_name").isin(
                    [name for table, name in delivery_keys if table == extract.name]
                )
            )
        table_files = deliveries.filter(col("table_name") == extract.name).select(
            "file_name"
        )
        return lookup_join(
            extract.rows, table_files, "file_name", max_count, "left_semi"
        )

    return [replace(extract, rows=filter_rows(extract)) for extract in extracts]


def validate_extracts(
    extracts: Sequence[Extract], reports: Reports
) -> ValidationResults:
    """Validate every delivery, report rejections and record leaks as masked findings."""
    findings = reports.write_findings(guards.scan_leaks(extracts))
    validation = ValidationResults(guards.screen_extracts(extracts, findings.df))
    if validation.refused_count:
        reports.write_refusals(validation.df)
    return validation


def stage_extracts(
    extracts: Sequence[Extract],
    validation: ValidationResults,
    tokenizer: Tokenizer,
    staging_path: str,
) -> DataFrame:
    """Tokenize the accepted deliveries, minting once for all tables, and return their staged part files."""
    accepted = filter_deliveries(
        extracts, validation.accepted, validation.accepted_sizes.deliveries
    )
    tokenizations = [
        TableTokenization(extract.rows, extract.roles.keys, extract.roles.texts)
        for extract in accepted
    ]
    resolution = tokenizer.resolve(
        union_all(tokenization.keys() for tokenization in tokenizations)
    )

    def stage_table(index: int) -> DataFrame:
        protected = tokenizations[index].apply(resolution)
        is_shuffled = tokenizations[index].shuffles_rows(resolution)
        staged = parts.stage_table_parts(
            protected, f"{staging_path}/{index}", validation.accepted_sizes, is_shuffled
        )
        return staged.withColumn("table_name", lit(extracts[index].name))

    staged = map_concurrently(
        validation.df.sparkSession, stage_table, range(len(extracts))
    )
    return parts.number_complete_parts(union_all(staged), validation.accepted)


def protect_extract(
    extract: Extract, tokenizer: Tokenizer, output_path: str, reports: Reports
) -> ProtectionResult:
    """Tokenize each valid delivery of a table, write it to ``output_path/stem/`` and read the rows back."""
    require_private_store(tokenizer, output_path)
    spark = extract.rows.sparkSession
    validation = validate_extracts([extract], reports)
    with scratch.scope(), parts.staging_below(spark, output_path) as staging_path:
        _write_folders(
            stage_extracts([extract], validation, tokenizer, staging_path),
            validation,
            output_path,
        )
    schema = protected_schema(
        extract.rows.schema, extract.roles.keys + extract.roles.texts
    )
    # The output may also contain deliveries from earlier runs.
    written = replace(extract, rows=parts.read_folders(spark, output_path, schema))
    (current_extract,) = filter_deliveries(
        [written], validation.accepted, validation.accepted_sizes.deliveries
    )
    return ProtectionResult(current_extract.rows, validation.df)


def validate_files(chunks: DataFrame, reports: Reports) -> ValidationResults:
    """Validate parsed files and record any leaks as masked findings."""
    validation = ValidationResults(
        guards.validate_chunks(chunks), header_leaks=sum_or_zero("header_leaks")
    )
    if validation.metrics["header_leaks"]:
        reports.write_findings(guards.to_masked_findings(guards.header_leaks(chunks)))
    if validation.leaking_count:
        reports.write_findings(
            guards.to_masked_findings(
                guards.find_chunk_leaks(validation.only_leaking(chunks))
            )
        )
    return validation


def stage_files(
    protected_chunks: DataFrame, validation: ValidationResults, staging_path: str
) -> DataFrame:
    """Stage each accepted file with its own header, masking card numbers in the header, and return the part files."""
    if validation.metrics["header_leaks"]:
        protected_chunks = guards.with_masked_header(protected_chunks)
    staged = parts.stage_chunk_parts(protected_chunks, staging_path)
    return parts.number_complete_parts(
        staged.withColumn("table_name", names.extract_table_name(col("file_name"))),
        validation.accepted,
    )


def protect_files(
    landing: Landing,
    policies: DataFrame,
    tokenizer: Tokenizer,
    output_path: str | None,
    reports: Reports,
) -> ProtectionResult:
    """Protect delimited files of any schema according to their table policies, and return their chunks.

    Each accepted file is written to ``output_path/stem/`` with the columns from its own header, unless
    ``output_path`` is None. The token import file is skipped.
    """
    if output_path is not None:
        require_private_store(tokenizer, output_path)
    reports.write_faults(landing.faults())
    chunks = records.stage_chunks(
        records.exclude_token_import(records.parse_chunks(landing, policies))
    ).df
    validation = validate_files(chunks, reports)
    if validation.refused_count:
        reports.write_refusals(validation.df)

    accepted = validation.without_refused(chunks)
    bundles = records.build_chunk_key_bundles(accepted)
    protected = records.tokenize_chunks(
        accepted, bundles, tokenizer.resolve(bundles.keys())
    )
    if output_path is not None:
        with parts.staging_below(policies.sparkSession, output_path) as staging_path:
            _write_folders(
                stage_files(protected, validation, staging_path),
                validation,
                output_path,
            )
    return ProtectionResult(protected, validation.df)


def protect_table(
    df: DataFrame,
    policy: Policy,
    tokenizer: Tokenizer,
    output_path: str,
    is_repeatable: bool = False,
) -> DataFrame:
    """Protect an entire table and read it back. If validation fails, raise an error listing all offending columns.

    The input is first materialized in scratch space so that the rows written are the rows validated. Set
    ``is_repeatable`` to skip this when every read returns the same rows, as with a fixed list of Parquet files.
    """
    require_private_store(tokenizer, output_path)
    if missing := policy.missing_columns(df):
        raise ValidationError(
            f"{policy.table_name} is refused: missing_column in {missing}"
        )
    with scratch.scope():
        df = df if is_repeatable else stage(df, "input").df
        roles = policy.roles(df, ignore=(), any_type=True)
        result = guards.validate_table(df, roles).first()
        if result.refusal:
            raise ValidationError(
                f"{policy.table_name} is refused: {result.refusal} in {result['columns']}"
            )
        protected = tokenize_table(df, tokenizer, roles.keys, roles.texts).rows
        write_protected(protected, output_path, expected_rows=result.rows_in)
    return df.sparkSession.read.schema(protected.schema).parquet(
        storage.literal(output_path)
    )


def _write_folders(
    staged: DataFrame, validation: ValidationResults, output_path: str
) -> None:
    folder = concat(names.output_folder(col("file_name")), lit("/"))
    parts.replace_folders(
        staged.withColumn("folder", folder),
        output_path,
        validation.accepted_sizes.deliveries,
    )

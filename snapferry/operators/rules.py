"""Validate a table's declared constraints with Spark jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lit, when

from snapferry.operators.references import count_orphans, orphans
from snapferry.operators.relational import matching_labels, union_all
from snapferry.spec import Field, TableSpec

REQUIRED = "required"
LENGTH = "length"
RANGE = "range"
UNIQUE = "unique"
ORPHAN = "orphan"


@dataclass(frozen=True)
class ValueRule:
    """A single-column validation rule. `broken`, `measured` and `allowed` are row-level SQL expressions."""

    column: str
    kind: str
    broken: str
    measured: str = "NULL"
    allowed: str = "NULL"

    @property
    def label(self) -> str:
        return format_rule_label(self.kind, self.column)


def format_rule_label(kind: str, *columns: str) -> str:
    """Format the rule label used in messages and quarantine records, e.g. 'email: unique'."""
    return f"{', '.join(columns)}: {kind}"


def build_value_rules(
    fields: Iterable[Field], kinds: Sequence[str] = (REQUIRED, LENGTH, RANGE)
) -> list[ValueRule]:
    """Build the rules of the given kinds from the field definitions.

    As with SQL VARCHAR, length is measured in code points and trailing spaces do not count toward the limit.
    """
    rules = []
    for field in fields:
        value_expr = f"`{field.name}`"
        if field.required:
            rules.append(ValueRule(field.name, REQUIRED, f"{value_expr} IS NULL"))
        if field.max_length is not None:
            limit = field.max_length
            length_expr = f"char_length(rtrim({value_expr}))"
            # Check byte length first: it needs no string scan and short-circuits for nearly every value.
            too_long = (
                f"octet_length({value_expr}) > {limit} AND {length_expr} > {limit}"
            )
            rules.append(
                ValueRule(field.name, LENGTH, too_long, length_expr, str(limit))
            )
        if field.bounds is not None:
            low, high = field.bounds
            violated_bound = f"IF({value_expr} < {low}, {low}, {high})"
            rules.append(
                ValueRule(
                    field.name,
                    RANGE,
                    f"{value_expr} NOT BETWEEN {low} AND {high}",
                    value_expr,
                    violated_bound,
                )
            )
    return [rule for rule in rules if rule.kind in kinds]


def violates_any_rule(rules: Sequence[ValueRule]) -> Column:
    """Return a non-null boolean column that is true if a row violates any rule."""
    return expr(
        f"({' OR '.join(f'({rule.broken})' for rule in rules) or 'false'}) IS TRUE"
    )


def violated_rule_labels(rules: Sequence[ValueRule]) -> Column:
    """Return an array with the label of each rule a row violates."""
    return matching_labels({rule.label: expr(rule.broken) for rule in rules})


def _violation_details(rules: Sequence[ValueRule]) -> Column:
    """Return a row's violations as an array of (column_name, rule, measured, allowed) structs."""
    violation_exprs = ", ".join(
        f"IF({rule.broken}, named_struct('column_name', '{rule.column}', 'rule', '{rule.kind}', "
        f"'measured', bigint({rule.measured}), 'allowed', bigint({rule.allowed})), NULL)"
        for rule in rules
    )
    return expr(f"array_compact(array({violation_exprs}))")


def find_value_violations(
    df: DataFrame, rules: Sequence[ValueRule], *passthrough_columns: Column | str
) -> DataFrame:
    """Return one row per violation, with `passthrough_columns`, column_name, rule, measured and allowed."""
    return df.filter(violates_any_rule(rules)).select(
        *passthrough_columns, inline(_violation_details(rules))
    )


def find_duplicate_values(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Return exact duplicate values of `columns`, with row_count, first_key and last_key.

    As with a SQL unique constraint, rows with a null in any of the columns are never duplicates.
    """
    return (
        df.dropna(subset=list(columns))
        .groupBy(*columns)
        .agg(
            F.count("*").alias("row_count"),
            F.min(key).alias("first_key"),
            F.max(key).alias("last_key"),
        )
        .filter("row_count > 1")
    )


def get_constraint_columns(spec: TableSpec) -> list[str]:
    """Return the columns in cross-row constraints: the primary key, unique columns and enforced foreign keys."""
    unique_columns = (column for columns in spec.unique for column in columns)
    return list(
        dict.fromkeys(
            [spec.key, *unique_columns, *(fk.column for fk in spec.enforced_keys)]
        )
    )


def prepare_for_validation(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Select only what `find_table_violations` needs: the constraint columns and each row's value violations."""
    rules = build_value_rules(spec.fields)
    return df.select(
        *get_constraint_columns(spec),
        when(violates_any_rule(rules), _violation_details(rules)).alias("findings"),
    )


def find_table_violations(
    spec: TableSpec,
    incoming_df: DataFrame,
    final_df: DataFrame,
    parents: Mapping[str, DataFrame],
) -> DataFrame:
    """Return all violations that block a load: rule, column_name, missing_id, row_key, measured and allowed.

    `incoming_df` comes from `prepare_for_validation`. Each check rescans it, so materialize it first.
    Value rules and foreign keys are checked on `incoming_df`, and uniqueness on `final_df`, the table as it would be
    after the load. Each duplicate value is reported once, under its largest key, with its row count as `measured`.
    `parents` maps each parent table's name to its keys.
    """
    row_key = col(spec.key).alias("row_key")

    def build_label_columns(rule: str, *columns: str) -> list[Column]:
        return [lit(rule).alias("rule"), lit(", ".join(columns)).alias("column_name")]

    violation_dfs = [
        incoming_df.select(
            row_key, expr("bigint(NULL) AS missing_id"), inline("findings")
        )
    ]
    for columns in ((spec.key,), *spec.unique):
        duplicates_df = find_duplicate_values(final_df, columns, spec.key).selectExpr(
            "last_key AS row_key", "row_count AS measured"
        )
        violation_dfs.append(
            duplicates_df.select("*", *build_label_columns(UNIQUE, *columns))
        )
    for fk in spec.enforced_keys:
        orphans_df = orphans(
            incoming_df,
            fk.column,
            parents[fk.parent],
            required=spec[fk.column].required,
        )
        violation_dfs.append(
            orphans_df.select(
                row_key,
                col(fk.column).alias("missing_id"),
                *build_label_columns(ORPHAN, fk.column),
            )
        )
    return union_all(violation_dfs).select(
        "rule", "column_name", "missing_id", "row_key", "measured", "allowed"
    )


def count_violations_by_rule(
    spec: TableSpec, df: DataFrame, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return rule, column_name and failing_rows for each of the table's rules, including those that pass."""

    def build_count_expr(rule: str, columns: Sequence[str], count: str) -> str:
        return f"named_struct('rule', '{rule}', 'column_name', '{', '.join(columns)}', 'failing_rows', {count})"

    value_exprs = (
        build_count_expr(rule.kind, [rule.column], f"count_if({rule.broken})")
        for rule in build_value_rules(spec.fields)
    )
    checks = [(df, ", ".join(value_exprs))]
    for columns in ((spec.key,), *spec.unique):
        checks.append(
            (
                find_duplicate_values(df, columns, spec.key),
                build_count_expr(UNIQUE, columns, "nvl(sum(row_count), 0)"),
            )
        )
    for fk in spec.enforced_keys:
        orphan_counts_df = count_orphans(df, fk.column, parents[fk.parent])
        checks.append(
            (orphan_counts_df, build_count_expr(ORPHAN, [fk.column], "orphan_rows"))
        )
    totals_df = union_all(
        check_df.selectExpr(f"array({count_exprs}) AS counts")
        for check_df, count_exprs in checks
    )
    return totals_df.select(inline("counts"))

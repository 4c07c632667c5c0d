"""Config-driven data quality rules for flagging typed transactions."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from typing import Any

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    when,
)

from ledgerloom.errors import ConfigError
from ledgerloom.functions.parsing import parse_date, parse_money, parse_time
from ledgerloom.operators.joins import lookup_join
from ledgerloom.schemas import TRANSACTION_TEXT_FIELDS
from ledgerloom.storage.filesystem import read_text_file

CLEAN = "CLEAN"

_PARSERS = {"decimal": parse_money, "date": parse_date, "time": parse_time}
_KINDS = ("required", "domain", "reference", *_PARSERS)

# Fields overwritten during casting, mapped to their parser. Raw values are kept in <field>_raw.
_CAST_FIELD_TYPES = {"amount": "decimal", "transaction_date": "date", "currency": None}


@dataclass(frozen=True)
class Rule:
    """A check on one string field of a transaction, and the flag assigned on violation."""

    kind: str | None
    field: str | None
    flag: str | None
    allowed: tuple[str, ...] = ()
    lenient: bool = False

    @property
    def source_column(self) -> str:
        """The column of a typed transaction that holds the field's raw value."""
        return (
            f"{self.field}_raw" if self.field in _CAST_FIELD_TYPES else str(self.field)
        )

    def problem(self) -> str | None:
        """Return a validation error message, or ``None`` if the rule is valid."""
        if self.kind not in _KINDS:
            return f"unknown kind {self.kind!r}"
        if self.field not in TRANSACTION_TEXT_FIELDS:
            return f"unknown field {self.field!r}"
        if self.flag is None:
            return "no flag"
        if self.kind == "domain" and not self.allowed:
            return "empty list of allowed values"
        if self.lenient and self.kind in _PARSERS:
            return f"a {self.kind} rule reads source text, so it can't be lenient"
        return None

    def broken(self, after_typing: bool = False) -> Column:
        """Return a predicate that is true where the rule is violated, otherwise false or null."""
        column = self.field if after_typing else self.source_column
        if self.kind == "required":
            return expr(f"{column} IS NULL")
        if self.kind == "domain":
            return ~expr(column).isin(*self.allowed)
        if self.kind == "reference":
            return expr(f"{column} IS NOT NULL AND {self.field}_known IS NULL")
        if _CAST_FIELD_TYPES.get(self.field) == self.kind:
            return expr(f"{column} IS NOT NULL AND {self.field} IS NULL")
        return isnotnull(column) & isnull(_PARSERS[self.kind](column))


@dataclass(frozen=True)
class RuleConfig:
    """The contents of a rule file: rules in order of precedence, and the declared date fields."""

    rules: tuple[Rule, ...]
    date_fields: tuple[str, ...] = ()

    def lenient_flag(self) -> Column:
        """Return the flag of the first lenient rule violated after casting and standardisation."""
        lenient_rules = (rule for rule in self.rules if rule.lenient)
        return first_match(
            (rule.broken(after_typing=True), rule.flag) for rule in lenient_rules
        )

    def screen(self, transactions: DataFrame) -> DataFrame:
        """Add ``first_fault``: the index of the first violated rule, excluding reference rules.

        Run before a shuffle, this allows the index to be shuffled instead of all the raw strings.
        """
        violations = (
            when(rule.broken(), index)
            for index, rule in enumerate(self.rules)
            if rule.kind != "reference"
        )
        return transactions.withColumn(
            "first_fault", coalesce(*violations, expr("int(NULL)"))
        )

    def flag(self, transactions: DataFrame, accounts: DataFrame) -> DataFrame:
        """Add ``dq_flag``: the flag of the first rule violated by the raw values."""
        if "first_fault" not in transactions.columns:
            transactions = self.screen(transactions)
        first_violation = col("first_fault")
        for index, rule in enumerate(self.rules):
            if rule.kind == "reference":
                first_violation = least(first_violation, when(rule.broken(), index))
        flag = get(lit([rule.flag for rule in self.rules]), first_violation)
        return resolve_references(transactions, self.rules, accounts).withColumn(
            "dq_flag", flag
        )


def first_match(cases: Iterable[tuple[Column, str]]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    labels = [when(condition, label) for condition, label in cases]
    return coalesce(*labels, expr("CAST(NULL AS STRING)"))


def resolve_references(
    transactions: DataFrame, rules: Sequence[Rule], accounts: DataFrame
) -> DataFrame:
    """Add a ``<field>_known`` indicator (true or null) for each foreign key to ``accounts``.

    ``accounts`` must be unique by id. Indicator columns from an earlier join are reused.
    """
    for rule in rules:
        indicator = f"{rule.field}_known"
        if rule.kind == "reference" and indicator not in transactions.columns:
            lookup_df = accounts.selectExpr(
                f"account_id AS {rule.source_column}", f"true AS {indicator}"
            )
            transactions = lookup_join(
                transactions, lookup_df, [rule.source_column], "left"
            )
    return transactions


def read_default_rules() -> str:
    """Read the rule file that ships with the package."""
    return files(__package__).joinpath("default_rules.yaml").read_text(encoding="utf-8")


def load_rules(path: str | None = None) -> RuleConfig:
    """Read and validate a rule file, defaulting to the one that ships with the package.

    The file either lists its ``rules`` in order, like ``default_rules.yaml``, or groups them into
    one section per check type (``null_checks``, ``domain_checks`` and so on).
    """
    text = read_default_rules() if path is None else read_text_file(path, "rule file")
    try:
        config = yaml.safe_load(text)
        has_rule_list = "rules" in config
        rules = tuple(
            _parse_rule_list(config) if has_rule_list else _parse_rule_sections(config)
        )
        date_fields = tuple(
            config.get("date_fields" if has_rule_list else "date_format_checks", ())
        )
    except (yaml.YAMLError, AttributeError, KeyError, TypeError) as error:
        raise ConfigError(f"rule file {path} is malformed: {error!r}") from error
    if not rules:
        raise ConfigError(f"rule file {path} holds no rules")
    for rule in rules:
        if rule_error := rule.problem():
            raise ConfigError(
                f"rule file {path}, {rule.kind} rule on {rule.field}: {rule_error}"
            )
    return RuleConfig(rules, date_fields)


def normalize_allowed_values(values: Iterable[Any] | None) -> tuple[str, ...]:
    """Convert allowed values to strings, dropping nulls because they never compare equal."""
    if isinstance(values, str):
        raise TypeError(f"allowed values must be a list, not {values!r}")
    return tuple(str(value) for value in values or () if value is not None)


def _parse_rule_list(config: Mapping[str, Any]) -> Iterator[Rule]:
    for entry in config["rules"]:
        allowed = normalize_allowed_values(entry.get("allowed"))
        lenient = entry.get("lenient", False)
        for field in entry["fields"]:
            yield Rule(entry.get("kind"), field, entry.get("flag"), allowed, lenient)


def _parse_rule_sections(config: Mapping[str, Any]) -> Iterator[Rule]:
    """Yield null, type, domain and reference rules, in order. The first two use fixed flags."""

    def get_transaction_checks(section: str, default: Any) -> Any:
        return config.get(section, {}).get("fact_transactions", default)

    for field in get_transaction_checks("null_checks", []):
        yield Rule("required", field, "NULL_REQUIRED", lenient=True)
    for field, kind in get_transaction_checks("type_checks", {}).items():
        checks = [(kind, field)]
        if field == "transaction_timestamp":
            time_field = "transaction_time"
            checks = [
                ("date", "transaction_date"),
                ("required", time_field),
                ("time", time_field),
            ]
        yield from (Rule(*check, "TYPE_MISMATCH") for check in checks)
    for field, entry in config.get("domain_checks", {}).items():
        allowed = normalize_allowed_values(entry.get("allowed"))
        yield Rule("domain", field, entry.get("dq_flag"), allowed, lenient=True)
    for entry in get_transaction_checks("referential_integrity", []):
        yield Rule("reference", entry["field"], entry.get("dq_flag"))

"""The pipeline's configuration file. ``examples/pipeline.yaml`` shows every setting."""

import os
import posixpath
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import UTC, date, datetime
from typing import Any

import yaml

from ledgerloom.errors import ConfigError
from ledgerloom.sources.files import DeliveryFormat
from ledgerloom.storage.filesystem import read_text_file

STOP_CONDITIONS = ("caught_up", "quiet", "never")

# Fallback locations used when no config path is given.
CONFIG_ENV_VAR = "LEDGERLOOM_CONFIG"
DEFAULT_CONFIG_PATHS = ("ledgerloom.yaml", "/etc/ledgerloom/pipeline.yaml")


@dataclass(frozen=True)
class InputPaths:
    """Input path (file, directory or glob) for each feed, and the source file format."""

    accounts_path: str
    customers_path: str
    transactions_path: str
    format: DeliveryFormat = DeliveryFormat()


@dataclass(frozen=True)
class OutputPaths:
    """Output paths for the batch tables and data quality report, and the gold catalog database."""

    bronze_path: str
    silver_path: str
    gold_path: str
    quarantine_path: str
    reports_path: str
    dq_report_path: str
    catalog_database: str | None = None

    @classmethod
    def under(cls, base_dir: str) -> "OutputPaths":
        """Build the default output paths under ``base_dir``."""
        names = ("bronze", "silver", "gold", "quarantine", "reports", "dq_report.json")
        return cls(*(posixpath.join(base_dir, name) for name in names))


@dataclass(frozen=True)
class StreamSettings:
    """Source, sink and stop condition settings for a stream."""

    stream_input_path: str
    stream_gold_path: str
    poll_interval_seconds: float = 10
    quiesce_timeout_seconds: float = 60
    stop_when: str = "caught_up"
    max_files_per_batch: int | None = None
    state_partitions: int | None = None
    tables: tuple[str, ...] = ("current_balances", "recent_transactions")

    def __post_init__(self) -> None:
        if self.stop_when not in STOP_CONDITIONS:
            raise ConfigError(
                f"stop_when must be one of {STOP_CONDITIONS}, not {self.stop_when!r}"
            )
        if not self.tables:
            raise ConfigError("a stream needs at least one table")


@dataclass(frozen=True)
class SparkSettings:
    """Settings for the SparkSession created by the CLI."""

    master: str | None = None
    app_name: str = "ledgerloom"
    conf: Mapping[str, Any] = field(default_factory=dict)


@dataclass(frozen=True)
class PipelineConfig:
    """Complete configuration for a pipeline run."""

    input: InputPaths
    output: OutputPaths
    as_of: date
    rules_path: str | None = None
    streaming: StreamSettings | None = None
    spark: SparkSettings = field(default_factory=SparkSettings)

    def to_yaml(self) -> str:
        """Serialize this configuration to YAML that :func:`load_config` can read."""
        config_dict = asdict(self)
        config_dict["dq"] = {"rules_path": config_dict.pop("rules_path")}
        return yaml.safe_dump(config_dict, sort_keys=False)


def load_config(
    path: str | None = None, environment: Mapping[str, str] = os.environ
) -> PipelineConfig:
    """Load a config file, raising a ``ConfigError`` that names any missing or unknown setting.

    If ``path`` is omitted, use ``LEDGERLOOM_CONFIG``, then the first default path that exists.
    """
    existing_defaults = filter(os.path.isfile, DEFAULT_CONFIG_PATHS)
    path = path or environment.get(CONFIG_ENV_VAR) or next(existing_defaults, None)
    if not path:
        default_paths = " or ".join(DEFAULT_CONFIG_PATHS)
        raise ConfigError(
            f"no configuration: name a file, set {CONFIG_ENV_VAR}, or write {default_paths}"
        )
    text = read_text_file(path, "configuration file")
    try:
        return _parse_config(yaml.safe_load(text))
    except KeyError as error:
        raise ConfigError(
            f"configuration file {path} lacks the setting {error}"
        ) from error
    except (yaml.YAMLError, AttributeError, TypeError, ValueError) as error:
        raise ConfigError(f"configuration file {path} is not valid: {error}") from error


def _parse_config(config_dict: Mapping[str, Any]) -> PipelineConfig:
    if unknown := set(config_dict) - {
        "input",
        "output",
        "as_of",
        "dq",
        "streaming",
        "spark",
    }:
        raise ValueError(f"unknown sections {sorted(unknown)}")
    inputs = config_dict["input"]
    outputs = config_dict["output"]
    default_outputs = OutputPaths.under(
        posixpath.dirname(outputs["gold_path"].rstrip("/"))
    )
    streaming = config_dict.get("streaming")
    if streaming and "tables" in streaming:
        streaming = {**streaming, "tables": tuple(streaming["tables"])}
    return PipelineConfig(
        input=InputPaths(
            **{**inputs, "format": DeliveryFormat(**inputs.get("format", {}))}
        ),
        output=OutputPaths(**{**asdict(default_outputs), **outputs}),
        as_of=date.fromisoformat(
            str(config_dict.get("as_of") or datetime.now(UTC).date())
        ),
        rules_path=(config_dict.get("dq") or {}).get("rules_path"),
        streaming=StreamSettings(**streaming) if streaming else None,
        spark=SparkSettings(**(config_dict.get("spark") or {})),
    )

"""Per-feed configuration for the batch jobs."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path

from tollgate.operators.cleanse import RefinementSpec
from tollgate.operators.quality import (
    Suite,
    expect_column_set,
    expect_column_type,
    expect_not_null,
)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The sort key does not have to be unique."""

    name: str
    columns: Mapping[str, str]
    sort_key: Sequence[str]
    nullable: bool = False


@dataclass(frozen=True)
class FeedSpec:
    """A feed's raw schema, refinement rules, data quality checks and target table.

    A batch is rejected if a `required` field has no value in any record. Without this rule, a
    field dropped upstream would be filled with its default and pass every check.

    A run date's batch consists of the Parquet files whose path, relative to that date's refined
    directory, contains a match for `batch_pattern`. Validation results are keyed by run time and
    `run_name`.
    """

    raw_fields: Mapping[str, str]
    required: Sequence[str]
    refinement: RefinementSpec
    suite: Suite
    table: TableSpec
    batch_pattern: str = ""
    run_name: str = "daily"

    def __post_init__(self) -> None:
        unknown_fields = set(self.required) - set(self.raw_fields)
        if unknown_fields or not self.required:
            raise ValueError(
                f"name at least one required field, and only raw fields: {unknown_fields}"
            )
        missing_columns = set(self.table.columns) - set(self.refinement.columns)
        if missing_columns:
            raise ValueError(
                f"refinement does not produce the table's columns {sorted(missing_columns)}"
            )

    @property
    def raw_schema(self) -> str:
        """The DDL schema used to read the raw files."""
        return to_ddl(self.raw_fields)

    @classmethod
    def from_toml(cls, text: str) -> "FeedSpec":
        """Parse a TOML configuration with the same structure as the bundled `incidents.toml`."""
        config = tomllib.loads(text)
        refinement = RefinementSpec(**config["refine"])
        suite_config = config["suite"]
        checks = [
            expect_column_set(refinement.columns),
            *[
                expect_column_type(name, dtype)
                for name, dtype in suite_config.get("types", {}).items()
            ],
            *[expect_not_null(name) for name in suite_config.get("not_null", ())],
        ]
        return cls(
            raw_fields=config["raw"]["fields"],
            required=config["raw"]["required"],
            refinement=refinement,
            suite=Suite(suite_config["name"], checks),
            table=TableSpec(**config["table"]),
            **config.get("validation", {}),
        )


def load_feed(name_or_path: str) -> FeedSpec:
    """Load a bundled feed configuration by name, or a custom one from a TOML file path."""
    is_path = name_or_path.endswith(".toml")
    config_file = (
        Path(name_or_path) if is_path else files(__package__) / f"{name_or_path}.toml"
    )
    return FeedSpec.from_toml(config_file.read_text(encoding="utf-8"))

"""A pool's spec: JSON from table to column to the attributes of the pool column made from it."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, replace

from tallyhouse.schemas import VISIT_POOL, Table

# The spec of the visit pool: every employee with sampled products and shops and a random amount.
DEFAULT_SPEC_JSON = json.dumps(
    {
        "employers": {
            "id": {"type": "primary", "data_type": "Integer", "function": "all"}
        },
        "visits": {
            "line_size": {
                "type": "extra",
                "data_type": "Float",
                "function": "random_range",
            }
        },
        "product": {"id": {"type": "extra", "data_type": "Integer", "function": "all"}},
        "shops": {"id": {"type": "extra", "data_type": "Integer", "function": "all"}},
    }
)

# The type names that a spec may use, and the column types they stand for.
DATA_TYPES = {
    "Integer": "bigint",
    "Float": "double",
    "Date": "date",
    "String": "string",
}

# The namespaces of the warehouse's own tables, which a pool of the same name must not replace.
RESERVED_NAMESPACES = ("retail", "marts", "settings", "audit", "quarantine", "drawn")


class SpecError(ValueError):
    """A spec from which no pool can be made."""


@dataclass(frozen=True)
class PoolColumn:
    """One entry of a spec. ``role`` and ``function`` matter only when the pool is filled."""

    source_table: str
    source_column: str
    data_type: str
    role: str | None
    function: str | None

    @property
    def name(self) -> str:
        return f"{self.source_table}_{self.source_column}"


def parse_spec(spec_json: str) -> list[PoolColumn]:
    """The entries of one spec. Its text is data: names and types are checked, never evaluated."""
    try:
        tables = json.loads(spec_json)
    except json.JSONDecodeError as error:
        raise SpecError(f"the spec is not JSON: {error}") from error
    spec = [
        _parse_pool_column(
            table, column, _require_object(attributes, f"{table}.{column}")
        )
        for table, columns in _require_object(tables, "the spec").items()
        for column, attributes in _require_object(columns, table).items()
    ]
    names = ["id", "pool_date", *[column.name.lower() for column in spec]]
    if len(set(names)) < len(names):
        raise SpecError("two pool columns would have the same name")
    return spec


def build_pool_table(namespace: str, name: str, spec: list[PoolColumn]) -> Table:
    """The declaration of the pool table of this name that has this spec."""
    if namespace in RESERVED_NAMESPACES or not re.fullmatch(r"\w+", namespace):
        raise SpecError(f"a pool cannot be kept in the namespace {namespace}")
    columns = {
        "id": "bigint",
        "pool_date": "date",
        **{column.name: column.data_type for column in spec},
    }
    return replace(VISIT_POOL, namespace=namespace, name=name, columns=columns)


def _require_object(value: object, what: str) -> dict:
    if not isinstance(value, dict):
        raise SpecError(f"{what} is not a JSON object")
    return value


def _parse_pool_column(table: str, column: str, attributes: dict) -> PoolColumn:
    if not re.fullmatch(r"\w+", f"{table}_{column}"):
        raise SpecError(f"{table}.{column} is not a plain name")
    data_type = DATA_TYPES.get(str(attributes.get("data_type")))
    if data_type is None:
        raise SpecError(
            f"{table}.{column} needs a data_type out of {', '.join(DATA_TYPES)}"
        )
    return PoolColumn(
        table, column, data_type, attributes.get("type"), attributes.get("function")
    )

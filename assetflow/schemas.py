"""Source tables, their keys and JSON field kinds, and common schemas."""

from __future__ import annotations

from dataclasses import dataclass

CASH = "tb_user_cash"
POSITION = "tb_user_position"
QUOTE = "tb_stock_quotation"
INOUT = "tb_user_inout"


@dataclass(frozen=True)
class SourceTable:
    """A keyed source table: JSON field kinds are 'int', 'string' or 'number'."""
    topic: str
    keys: tuple[tuple[str, str], ...]
    values: tuple[tuple[str, str], ...]

    @property
    def key_names(self) -> list[str]:
        return [k for k, _ in self.keys]

    @property
    def value_names(self) -> list[str]:
        return [v for v, _ in self.values]

    @property
    def columns(self) -> list[tuple[str, str]]:
        return list(self.keys) + list(self.values)


# The four tables of the brokerage, as their rows appear in JSON.
TABLES = {
    CASH: SourceTable(CASH, (("uid", "int"),), (("cash_value", "number"),)),
    POSITION: SourceTable(POSITION, (("uid", "int"), ("stock_id", "string")),
                          (("quantity", "number"),)),
    QUOTE: SourceTable(QUOTE, (("stock_id", "string"),), (("price", "number"),)),
    INOUT: SourceTable(INOUT, (("id", "int"),),
                       (("uid", "int"), ("inout_type", "string"), ("inout_value", "number"))),
}

# Fields of a row that must be present and non-null besides the key.
REQUIRED_VALUES = {INOUT: ("uid",)}

TOPIC_RECORD_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]
WIRE_COLUMNS = ["topic", "key", "value", "seq", "ts"]

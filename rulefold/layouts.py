"""Rule layouts: which columns key, join and make up a configuration rule.

Two layouts exist. AIR rules carry a logic type (``P``, ``C``, ...) that is
part of the rule instance; CSER rules do not. A layout is plain data so that
one set of operators serves both.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RuleLayout:
    name: str
    # columns naming one rule instance: all lines of one rule of one item
    instance_key: tuple[str, ...]
    # columns matching a values row to a rules line (null matches null)
    join_key: tuple[str, ...]
    # the cells of one body line, in output order
    body_cells: tuple[str, ...]
    # cells taken from the rules side and from the values side
    rules_cells: tuple[str, ...]
    values_cells: tuple[str, ...]
    # workbook sheets of squashed output: (sheet name, logic type routed to it or None for all)
    sheets: tuple[tuple[str, str | None], ...]
    # column order of a squashed workbook sheet after rule_id and the body cells
    list_columns: tuple[str, ...]
    # original extract headers, keyed by our column names
    headers: tuple[tuple[str, str], ...] = ()

    def header_of(self, column: str) -> str:
        return dict(self.headers).get(column, column)


# Source headers of the rule extracts and our names for them.
RULE_HEADERS = (
    ("branch_plant", "Branch Plant"),
    ("item_number", "Item Number"),
    ("rule_no", "Rule #"),
    ("logic_type", "L T"),
    ("seq", "SEQ #"),
    ("and_or", "And /Or"),
    ("def_rel", "Def. Rel."),
    ("parent_segment", "Parent Sgmt"),
    ("select_value", "Select Value"),
    ("segment_value", "Segment Value"),
    ("second_item_number", "2nd Item Number"),
    ("table_name", "Table Name"),
    ("derived_calculation", "Derived Calculation"),
    ("ext_program_id", "Ext Program ID"),
    ("description", "Description"),
    ("date_updated", "Date Updated"),
)

AIR = RuleLayout(
    name="AIR",
    instance_key=("item_number", "rule_no", "logic_type"),
    join_key=("item_number", "rule_no", "logic_type", "seq", "parent_segment"),
    body_cells=("logic_type", "seq", "and_or", "def_rel", "parent_segment", "select_value",
                "segment_value", "second_item_number", "table_name", "derived_calculation",
                "ext_program_id"),
    rules_cells=("and_or", "def_rel", "select_value", "second_item_number", "table_name",
                 "derived_calculation", "ext_program_id"),
    values_cells=("segment_value",),
    sheets=(("P Rules", "P"), ("C Rules", "C")),
    list_columns=("first_part", "rule_numbers", "part_numbers", "number_of_appearances"),
    headers=RULE_HEADERS,
)

CSER = RuleLayout(
    name="CSER",
    instance_key=("item_number", "rule_no"),
    join_key=("item_number", "rule_no", "seq", "parent_segment"),
    body_cells=("seq", "and_or", "parent_segment", "def_rel", "select_value", "segment_value"),
    rules_cells=("and_or", "def_rel", "select_value"),
    values_cells=("segment_value",),
    sheets=(("CSER Rules", None),),
    list_columns=("part_numbers", "rule_numbers", "first_part", "number_of_appearances"),
    headers=RULE_HEADERS,
)

LAYOUTS = {"AIR": AIR, "CSER": CSER}

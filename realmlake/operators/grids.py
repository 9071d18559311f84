"""Slot usage and item placement checks for inventory and vault grids."""

from pyspark.sql import DataFrame

from realmlake.functions.columns import derive, aggregate_by
from realmlake.functions.numbers import span
from realmlake.operators.items import OWNER, STORAGE, WORN_SLOTS
from realmlake.plans.joins import skew_join
from realmlake.sources.catalog import with_definition

GRID_WIDTH = 8
# Slots in an inventory's main grid, in each of its extensions, and in each page of a vault.
INVENTORY_SLOTS = 64
BAG_SLOTS = 32
VAULT_SLOTS = 120

_STORAGE_KEY = ["storage", "owner_id"]


def get_storages(characters: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return every inventory and vault with its ``capacity`` in slots."""
    inventories = characters.selectExpr(
        "'inventory' AS storage",
        "character_id AS owner_id",
        f"{INVENTORY_SLOTS} + {BAG_SLOTS}L * greatest(bag_count, 0) AS capacity",
    )
    return inventories.union(
        accounts.selectExpr(
            "'vault'", "account_id", f"{VAULT_SLOTS}L * if(vault_extended, 2, 1)"
        )
    )


def explode_item_slots(
    items: DataFrame, storages: DataFrame, config: DataFrame
) -> DataFrame:
    """Explode the unequipped items in ``storages`` (see ``get_storages``) into one row per ``covered`` slot.

    ``fits`` is true if the item lies within a single grid. An item covering no slots gets one row with null ``covered``.
    """
    stored_items = derive(items, storage=STORAGE, owner_id=OWNER).where(
        f"storage = 'vault' OR slot < 0 OR slot >= {WORN_SLOTS}"
    )
    shape_sql = "if(width IS NOT NULL AND height IS NOT NULL, struct(width, height), NULL) AS shape"
    sized_items = derive(
        skew_join(
            with_definition(stored_items, config, "item", shape_sql, how="left"),
            storages,
            _STORAGE_KEY,
        ),
        width="bigint(greatest(coalesce(shape.width, 1), 0))",
        height="bigint(greatest(coalesce(shape.height, 1), 0))",
        cell=f"slot - if(storage = 'inventory', {WORN_SLOTS}L, 0)",
    )
    grid_end_sql = f"""CASE
        WHEN storage = 'vault' THEN (cell div {VAULT_SLOTS} + 1) * {VAULT_SLOTS}
        WHEN cell < {INVENTORY_SLOTS} THEN {INVENTORY_SLOTS}
        ELSE {INVENTORY_SLOTS} + ((cell - {INVENTORY_SLOTS}) div {BAG_SLOTS} + 1) * {BAG_SLOTS} END"""
    fits_sql = f"""cell >= 0 AND cell < capacity AND cell % {GRID_WIDTH} + width <= {GRID_WIDTH}
        AND cell + {GRID_WIDTH} * (height - 1) < {grid_end_sql}"""
    item_cells = derive(
        derive(sized_items, fits=fits_sql),
        piece=f"explode_outer(if(fits, {span(0, 'width * height - 1')}, NULL))",
    )
    covered_sql = (
        f"int(slot + {GRID_WIDTH} * (piece div width) + piece % width) AS covered"
    )
    return item_cells.selectExpr(
        *storages.columns, "item_id", "slot", "fits", covered_sql
    )


def compute_storage_usage(item_slots: DataFrame) -> DataFrame:
    """For each non-empty storage, count items and occupied slots (``taken``) and list overlaps (``shared``)."""
    slot_usage = aggregate_by(
        item_slots,
        [*_STORAGE_KEY, "capacity", "covered"],
        layers="count(covered)",
        items="count_if(coalesce(covered, slot) = slot)",
        misplaced="count_if(NOT fits)",
    )
    return aggregate_by(
        slot_usage,
        [*_STORAGE_KEY, "capacity"],
        item_count="sum(items)",
        misplaced="sum(misplaced)",
        shared="collect_list(covered) FILTER (WHERE layers > 1)",
        taken="count(covered)",
    )


def build_storage_report(storages: DataFrame, usage: DataFrame) -> DataFrame:
    """Count items, misplaced items, overlapping slots and free slots for every storage, including empty ones."""
    usage_counts = derive(usage, overlap_slots="bigint(size(shared))").drop("capacity")
    report = storages.join(usage_counts, _STORAGE_KEY, "left").fillna(0)
    return report.selectExpr(
        *_STORAGE_KEY,
        "item_count",
        "misplaced",
        "overlap_slots",
        "capacity - taken AS free_slots",
    )


def find_misplaced_items(
    items: DataFrame, usage: DataFrame, config: DataFrame
) -> DataFrame:
    """Return items that are out of bounds or overlap another item. Only storages with violations are rechecked."""
    item_slots = explode_item_slots(
        items, usage.where("misplaced > 0 OR size(shared) > 0"), config
    )
    violations = item_slots.where("NOT fits OR array_contains(shared, covered)")
    return violations.selectExpr(
        *_STORAGE_KEY,
        "item_id",
        "slot",
        "if(fits, 'overlapping', 'misplaced') AS problem",
    ).distinct()

"""Pure Python reference implementations of algorithms that cannot be expressed in SQL."""

from collections.abc import Iterable
from operator import itemgetter


def group_rows(rows: Iterable, *columns: str) -> dict[object, list]:
    """Group rows by one column's value, or by a tuple of several, preserving row order."""
    groups: dict[object, list] = {}
    for row in rows:
        groups.setdefault(itemgetter(*columns)(row), []).append(row)
    return groups


def sort_oldest_first(records: Iterable) -> list:
    """Sort journal records by date, then by sequence number."""
    return sorted(records, key=itemgetter("journal_date", "seq"))


def component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components: dict[int, set[int]] = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def nearest_name(text: str | None, names: Iterable[str], max_edits: int) -> tuple:
    """Return the closest name and its edit distance, or ``(None, None)`` if none is in range."""
    if text is None:
        return None, None
    normalized = text.strip(" ").lower()
    distance, name = min(
        (_edit_distance(normalized, name.strip(" ").lower()), name) for name in names
    )
    return (name, distance) if distance <= max_edits else (None, None)


def _edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for source_char in source:
        prev_row, row = row, [row[0] + 1]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]

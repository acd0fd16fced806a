import re
from collections import Counter
from itertools import combinations

from tests.brute_force import values as v


def _objects(tables):
    return [row for row in v.waiting(tables) if v.is_object(row)]


def key_profile(tables):
    rows = _objects(tables)
    for key, values in v.group_values_by_key(rows).items():
        type_counts = Counter(map(v.json_type, values))
        counts = (
            type_counts[json_type]
            for json_type in "string integer decimal boolean null array object".split()
        )
        integers = {
            v.integer(value, 64) for value in values if v.json_type(value) == "integer"
        } - {None}
        min_max = min(integers, default=None), max(integers, default=None)
        yield key, len(values), len(values) / len(rows), *counts, values.count(
            ""
        ), *min_max


def column_type(key, values):
    values = [value for value in values if v.text(value)]
    types = set(map(v.json_type, values))
    if types and types <= {"array", "object"}:
        return "json"
    if (
        types == {"integer"}
        and key != "timestamp"
        and not key.endswith(("_at", "_date"))
    ):
        for bits, type_name in ((32, "integer"), (64, "bigint")):
            if not any(v.is_bad(value, bits) for value in values):
                return type_name
    return "text"


def type_infer(tables):
    for key, values in v.group_values_by_key(v.waiting(tables)).items():
        yield key, sum(bool(v.text(value)) for value in values), column_type(
            key, values
        )


def column_naming(tables):
    def normalize_key(key):
        base = re.sub("[^a-z0-9]+", "_", v.ascii_lower(key)).strip("_")
        return base if base[:1].isalpha() else "f_" + base

    for base, keys in v.group(
        v.group_values_by_key(v.waiting(tables)), normalize_key
    ).items():
        first_rank = 2 if base in ("source_id", "source_object") else 1
        for rank, (_, key) in enumerate(
            sorted((key != base, key) for key in keys), first_rank
        ):
            name = base if rank == 1 else f"{base}__{rank}"
            yield key, name, name in "user order table group select where from".split()


def drift_timeline(tables):
    dated_rows = [
        row for row in tables["staging_raw"] if row.received_at and v.is_object(row)
    ]
    previous_types = {}
    for day, rows in sorted(
        v.group(dated_rows, lambda row: row.received_at.date()).items()
    ):
        for key, values in v.group_values_by_key(rows).items():
            dominant_type = v.most_common(Counter(map(v.json_type, values)))
            type_changed = previous_types.get(key, dominant_type) != dominant_type
            yield day, key, len(values), len(values) / len(
                rows
            ), key not in previous_types, dominant_type, type_changed
            previous_types[key] = dominant_type


def nested_path_profile(tables):
    def visit(value, path="$", depth=0):
        yield path, v.json_type(value), depth
        if isinstance(value, list):
            for item in value:
                yield from visit(item, path + "[]", depth + 1)
        if isinstance(value, dict):
            for key, item in value.items():
                escaped_key = (
                    key.replace("\\", "\\\\").replace(".", "\\.").replace("[", "\\[")
                )
                yield from visit(item, f"{path}.{escaped_key}", depth + 1)

    value_counts, row_counts = Counter(), Counter()
    for row in v.waiting(tables):
        if (payload := v.parse(row.raw_payload)) is not v.INVALID:
            value_counts.update(visit(payload))
            row_counts.update(set(visit(payload)))
    return [
        (*path_key, count, row_counts[path_key])
        for path_key, count in value_counts.items()
    ]


def count_value_classes(values):
    def classify(value):
        text = v.text(value)
        if isinstance(value, (dict, list)):
            return "json"
        if re.fullmatch("-?[0-9]+", text):
            return "integer"
        if (
            text.count("@") == 1
            and text[0] != "@"
            and "." in text.split("@")[1]
            and " " not in text
        ):
            return "email"
        long_date_match = re.fullmatch(r"(\w+) [0-9]{1,2}, [0-9]{4}", text)
        is_date = re.match("[0-9]{4}-[0-9]{2}-[0-9]{2}", text) or (
            long_date_match and long_date_match[1] in v.MONTHS
        )
        return "date" if is_date else "text"

    return Counter(classify(value) for value in values if v.text(value))


def value_class_profile(tables):
    for key, values in v.group_values_by_key(v.waiting(tables)).items():
        counts = count_value_classes(values)
        yield from (
            (key, name, n, n / counts.total(), name == v.most_common(counts))
            for name, n in counts.items()
        )


def _group_by_key_set(rows):
    return v.group(rows, lambda row: tuple(sorted(v.members(row))))


def shape_census(tables):
    for keys, rows in _group_by_key_set(_objects(tables)).items():
        timestamps = [row.received_at for row in rows if row.received_at]
        yield rows[0].id, keys, len(keys), len(rows), min(
            timestamps, default=None
        ), max(timestamps, default=None)


def _count_keys(rows):
    return Counter(key for row in rows for key in v.members(row))


def key_cooccurrence(tables):
    counts = _count_keys(v.waiting(tables))
    pair_counts = Counter(
        pair
        for row in v.waiting(tables)
        for pair in combinations(sorted(v.members(row)), 2)
    )
    return [
        (a, b, n, counts[a], counts[b], n / (counts[a] + counts[b] - n))
        for (a, b), n in pair_counts.items()
    ]


def find_connected_components(items, is_linked):
    """Yield connected components (single-linkage clusters) using pairwise comparison."""
    unvisited = list(items)
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            component += [other for other in unvisited if is_linked(member, other)]
            unvisited = [other for other in unvisited if not is_linked(member, other)]
        yield component


def shape_clusters(tables):
    key_counts = _count_keys(v.records(tables))
    rows_by_key_set = v.group(
        v.records(tables),
        lambda row: frozenset(k for k in v.members(row) if key_counts[k] >= 10),
    )
    yield from ((row.id, row.id, 1) for row in rows_by_key_set.pop(frozenset(), []))
    for cluster in find_connected_components(
        rows_by_key_set, lambda a, b: len(a & b) * 10 >= len(a | b) * 7
    ):
        ids = sorted(row.id for keys in cluster for row in rows_by_key_set[keys])
        yield from ((row_id, ids[0], len(ids)) for row_id in ids)


def covering_sample(tables):
    weights = _count_keys(v.waiting(tables))
    total = weights.total()
    candidates = [rows[0] for rows in _group_by_key_set(_objects(tables)).values()]
    for rank in range(1, 51):
        if weights:
            best_row = max(
                candidates,
                key=lambda row: (sum(weights[key] for key in v.members(row)), -row.id),
            )
            gains = [weights.pop(key) for key in v.members(best_row) if key in weights]
            yield rank, best_row.id, best_row.object_name, len(gains), sum(gains), (
                total - weights.total()
            ) / total

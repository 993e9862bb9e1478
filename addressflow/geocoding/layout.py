"""Declarative mapping from a provider's JSON response to the fields that the library needs."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from addressflow.functions.text import quoted

STATUSES = ("ok", "no_match", "throttled", "error")
# Reported instead of a regular status when the provider rejects the credential.
REFUSED = "refused"
LEVELS = ("address", "street", "locality")
CANDIDATE_FIELDS = {
    "place_id": "STRING",
    "formatted": "STRING",
    "lat": "DOUBLE",
    "lon": "DOUBLE",
    "match_level": "STRING",
    "distance": "INT",
}

# SQL defaults for optional fields whose path is None.
_FIELD_DEFAULTS = {"formatted": "string(NULL)", "distance": "0"}
_PATH = re.compile(r"[\w@$-]+(\.[\w@$-]+|\[[0-9]+\])*")
_STEP = re.compile(r"[\w@$-]+|\[[0-9]+\]")
_ELEMENTS = "[]"


@dataclass(frozen=True)
class ResponseLayout:
    """The structure of a provider's responses, validated on construction before any paid call.

    ``fields`` gives the JSON paths of ``status`` and the ``candidates`` array within a response
    body, and of each of ``CANDIDATE_FIELDS`` within a candidate, such as ``geometry.point[1]``. The
    path of ``formatted`` or ``distance`` may be None. Without a distance, all candidates tie.

    ``statuses`` and ``levels`` map the provider's values, as strings, to ``STATUSES`` and
    ``LEVELS``. An unmapped status marks the body as malformed, and an unmapped level becomes null.
    If ``levels`` is None, the provider's levels pass through unchanged. A status may also map to
    ``REFUSED``, which fails the lookup job.
    """

    fields: Mapping[str, str | None] = field(hash=False)
    statuses: Mapping[str, str] = field(hash=False)
    levels: Mapping[str, str] | None = field(hash=False)

    def __post_init__(self) -> None:
        for name in ("status", "candidates", *CANDIDATE_FIELDS):
            path = self.fields.get(name, "")
            if not (
                _PATH.fullmatch(path or "")
                or (path is None and name in _FIELD_DEFAULTS)
            ):
                raise ValueError(f"the layout has no valid path for {name}")
        _validate_value_mapping(self.statuses, (*STATUSES, REFUSED))
        if self.levels is not None:
            _validate_value_mapping(self.levels, LEVELS)
        self.schema()

    def schema(self) -> str:
        """Return the DDL schema of the fields read from a response body."""
        paths = [
            (self.fields[n], dtype)
            for n, dtype in CANDIDATE_FIELDS.items()
            if self.fields[n]
        ]
        array_ddl = f"ARRAY<STRUCT<{_struct_fields_ddl(paths)}>>"
        return _struct_fields_ddl(
            [(self.fields["status"], "STRING"), (self.fields["candidates"], array_ddl)]
        )

    def status(self, body: str) -> str:
        """Return SQL for the status of a parsed ``body``; an unmapped status evaluates to null."""
        return _value_mapping_sql(self._value(body, "status"), self.statuses)

    def status_of(self, body: str | None) -> str | None:
        """Extract the status from a raw body, so a worker can react before Spark parses it."""
        try:
            value = json.loads(body)
            for step in _STEP.findall(self.fields["status"]):
                value = value[int(step[1:-1]) if step[0] == "[" else step]
        except (TypeError, ValueError, LookupError, RecursionError):
            return None
        text = value if isinstance(value, str) else json.dumps(value)
        return next(
            (mapped for raw, mapped in self.statuses.items() if str(raw) == text), None
        )

    def candidates(self, body: str) -> str:
        """Return SQL for a parsed ``body``'s array of candidates, with ``CANDIDATE_FIELDS``."""
        values = {name: self._value("given", name) for name in CANDIDATE_FIELDS}
        if self.levels is not None:
            values["match_level"] = _value_mapping_sql(
                values["match_level"], self.levels
            )
        fields_sql = ", ".join(f"'{name}', {value}" for name, value in values.items())
        return f"transform({self._value(body, 'candidates')}, given -> named_struct({fields_sql}))"

    def _value(self, expr: str, name: str) -> str:
        if self.fields[name] is None:
            return _FIELD_DEFAULTS[name]
        for step in _STEP.findall(self.fields[name]):
            expr = (
                f"get({expr}, {step[1:-1]})" if step[0] == "[" else f"{expr}.`{step}`"
            )
        return expr


def _validate_value_mapping(
    mapping: Mapping[str, str], allowed: tuple[str, ...]
) -> None:
    if not {allowed[0]} <= set(mapping.values()) <= set(allowed):
        raise ValueError(
            f"the layout must map a value to {allowed[0]}, and all to one of {allowed}"
        )


def _value_mapping_sql(value: str, mapping: Mapping[str, str]) -> str:
    cases = (
        f"WHEN {quoted(str(raw))} THEN '{mapped}'" for raw, mapped in mapping.items()
    )
    return f"CASE {value} {' '.join(cases)} END"


def _struct_fields_ddl(typed_paths: list[tuple[str, str]]) -> str:
    """Build a struct's DDL field list from (JSON path, data type) pairs."""
    steps = [
        [
            *(_ELEMENTS if step[0] == "[" else step for step in _STEP.findall(path)),
            dtype,
        ]
        for path, dtype in typed_paths
    ]
    return _type_ddl(steps).removeprefix("STRUCT<").removesuffix(">")


def _type_ddl(paths: list[list[str]]) -> str:
    """Build a nested DDL type from paths, each a list of steps followed by its leaf type."""
    children: dict[str, list] = {}
    for first, *rest in paths:
        children.setdefault(first, []).append(rest)
    if len(children) == 1 and all(len(path) == 1 for path in paths):
        return paths[0][0]
    if any(len(path) == 1 for path in paths) or (
        _ELEMENTS in children and len(children) > 1
    ):
        raise ValueError("the layout's paths contradict each other")
    if _ELEMENTS in children:
        return f"ARRAY<{_type_ddl(children[_ELEMENTS])}>"
    return f"STRUCT<{', '.join(f'`{name}` {_type_ddl(rest)}' for name, rest in children.items())}>"


DEFAULT_LAYOUT = ResponseLayout(
    {name: name for name in ("status", "candidates", *CANDIDATE_FIELDS)},
    {status: status for status in STATUSES},
    levels=None,
)

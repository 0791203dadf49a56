"""Column expressions for catalog resource names.

Names are matched from the start only, so a trailing path such as ``/entries/e`` is allowed and
ignored; every segment must be non-empty and free of ``/``.  ``regexp_extract`` yields ``''`` on
a miss, so callers test ``rlike`` first and use the groups only when it holds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, TAG_TEMPLATE

# Source-name patterns: templates may also be written in the target's collection name.
TEMPLATE_PATTERN = r"^projects/([^/]+)/locations/([^/]+)/(?:tagTemplates|aspectTypes)/([^/]+)"
GROUP_PATTERN = r"^projects/([^/]+)/locations/([^/]+)/entryGroups/([^/]+)"


def _match(name: Column, pattern: str, group: int) -> Column:
    return F.regexp_extract(name, pattern, group)


def parse_name(name: Column, resource_type: Column | str) -> Column:
    """Struct ``{ok, projectId, location, resourceId}`` for a name of the given kind.

    ``resource_type`` is ``ENTRY_GROUP``, ``TAG_TEMPLATE`` or a column holding one of them.
    ``ok`` is false (never null) when the name does not parse; the parts are then null.
    """
    if isinstance(resource_type, str) and resource_type in (ENTRY_GROUP, TAG_TEMPLATE):
        pattern = TEMPLATE_PATTERN if resource_type == TAG_TEMPLATE else GROUP_PATTERN
        ok = F.coalesce(F.regexp_like(name, F.lit(pattern)), F.lit(False))

        def part(i: int) -> Column:
            return F.when(ok, _match(name, pattern, i))
    else:
        kind = F.col(resource_type) if isinstance(resource_type, str) else resource_type
        is_template = kind == F.lit(TAG_TEMPLATE)
        is_group = kind == F.lit(ENTRY_GROUP)
        ok_template = F.regexp_like(name, F.lit(TEMPLATE_PATTERN))
        ok_group = F.regexp_like(name, F.lit(GROUP_PATTERN))
        ok = F.coalesce(F.when(is_template, ok_template).when(is_group, ok_group), F.lit(False))

        def part(i: int) -> Column:
            return (F.when(is_template & ok, _match(name, TEMPLATE_PATTERN, i))
                    .when(is_group & ok, _match(name, GROUP_PATTERN, i)))
    return F.struct(
        ok.alias("ok"), part(1).alias("projectId"), part(2).alias("location"),
        part(3).alias("resourceId"),
    )


def source_name(resource_type: Column | str, project: Column, location: Column,
                resource_id: Column) -> Column:
    """Canonical source-catalog name: ``projects/P/locations/L/{tagTemplates|entryGroups}/ID``."""
    kind = F.col(resource_type) if isinstance(resource_type, str) else resource_type
    collection = F.when(kind == F.lit(TAG_TEMPLATE), F.lit("tagTemplates")).otherwise(
        F.lit("entryGroups"))
    return F.concat(F.lit("projects/"), project, F.lit("/locations/"), location, F.lit("/"),
                    collection, F.lit("/"), resource_id)


def target_candidates(resource_type: Column, project: Column, location: Column,
                      resource_id: Column) -> Column:
    """Array of the two ranked target names a source resource may have after migration.

    Groups keep their location; templates become aspect types in ``global``.  The second
    candidate suffixes the id with the *source* location, even when that is ``global``.
    """
    is_template = resource_type == F.lit(TAG_TEMPLATE)
    target_location = F.when(is_template, F.lit("global")).otherwise(location)
    collection = F.when(is_template, F.lit("aspectTypes")).otherwise(F.lit("entryGroups"))
    prefix = F.concat(F.lit("projects/"), project, F.lit("/locations/"), target_location,
                      F.lit("/"), collection, F.lit("/"))
    return F.array(F.concat(prefix, resource_id),
                   F.concat(prefix, resource_id, F.lit("_"), location))


def kind_of_name(name: Column) -> Column:
    """The kind a name parses as (group or template), or null, for attributing child paths."""
    return (F.when(F.regexp_like(name, F.lit(GROUP_PATTERN)), F.lit(ENTRY_GROUP))
            .when(F.regexp_like(name, F.lit(TEMPLATE_PATTERN)), F.lit(TAG_TEMPLATE)))


def parent_resource(name: Column) -> Column:
    """Struct ``{resourceType, resourceName}`` of the group or template a path rolls up to.

    ``.../entryGroups/g/entries/e`` gives group ``g``; a name that is neither gives nulls.
    """
    kind = kind_of_name(name)
    parts = parse_name(name, kind)
    return F.struct(
        kind.alias("resourceType"),
        F.when(parts["ok"], source_name(kind, parts["projectId"], parts["location"],
                                        parts["resourceId"])).alias("resourceName"),
    )


def wire_kind(resource_type: Column) -> Column:
    """Kind as spelled in JSON work items: ``EntryGroup`` or ``TagTemplate``."""
    return (F.when(resource_type == F.lit(ENTRY_GROUP), F.lit("EntryGroup"))
            .when(resource_type == F.lit(TAG_TEMPLATE), F.lit("TagTemplate")))

"""Scope selection: which projects and mapped resources an organization, folder or project
scope covers.

A scope is a predicate over the projects snapshot; resources join the selected projects with a
semi join, so no ancestry array is exploded and no resource row is repeated.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catshift import ENTRY_GROUP, SOURCE_SYSTEM, TAG_TEMPLATE, TARGET_SYSTEM
from catshift.functions.names import parse_name
from catshift.operators.discovery import latest_on_or_before

SCOPE_PATTERN = re.compile(r"^(organizations|folders|projects)/(\d+)$")
BOTH_SYSTEMS = (SOURCE_SYSTEM, TARGET_SYSTEM)


@dataclass(frozen=True)
class Scope:
    """One organization, folder or project, written ``organizations/123`` and so on."""

    kind: str
    number: str

    @classmethod
    def parse(cls, text: str) -> "Scope":
        match = SCOPE_PATTERN.match(text or "")
        if not match:
            raise ValueError(f"scope must look like organizations|folders|projects/<digits>: "
                             f"{text!r}")
        return cls(match.group(1), match.group(2))

    def __str__(self) -> str:
        return f"{self.kind}/{self.number}"


def projects_in_scope(projects: DataFrame, scope: Scope | str) -> DataFrame:
    """Projects under the scope: ``projectId, projectNumber``.

    A project with an empty ancestry is never in scope, not even under its own project scope.
    Ancestor ids compare as strings, project numbers as integers.
    """
    scope = Scope.parse(scope) if isinstance(scope, str) else scope
    has_ancestry = F.size("ancestry") > 0
    if scope.kind == "projects":
        hit = F.col("projectNumber") == F.lit(int(scope.number))
    else:
        wanted = "ORGANIZATION" if scope.kind == "organizations" else "FOLDER"
        hit = F.exists("ancestry", lambda e: (e["type"] == F.lit(wanted))
                       & (e["id"] == F.lit(scope.number)))
    return (projects.where(has_ancestry & F.coalesce(hit, F.lit(False)))
            .select("projectId", "projectNumber").dropDuplicates(["projectId"]))


def _in_scope(view: DataFrame, scoped_projects: DataFrame, kind: str, id_col: str,
              systems: tuple[str, ...], name_from: str | None, as_of: str | dt.date,
              extra: list[str]) -> tuple[DataFrame, DataFrame]:
    latest = latest_on_or_before(view, as_of, per=None)
    rows = (latest.where(F.col("dataplexResourceName").isNotNull()
                         & F.col("managingSystem").isin(*systems))
            .join(scoped_projects.select("projectId"), "projectId", "left_semi")
            .select(F.col("resourceName").alias("dataCatalogResourceName"),
                    "dataplexResourceName", "managingSystem", *extra)
            .distinct())
    if name_from is None:
        use_source = F.col("managingSystem") == F.lit(SOURCE_SYSTEM)
    else:
        use_source = F.lit(name_from == SOURCE_SYSTEM)
    chosen = F.when(use_source, F.col("dataCatalogResourceName")).otherwise(
        F.col("dataplexResourceName"))
    parsed = rows.withColumn("_p", parse_name(chosen, kind))
    good = parsed.where(F.col("_p.ok")).select(
        "dataCatalogResourceName", "dataplexResourceName", "managingSystem", *extra,
        F.col("_p.projectId").alias("projectId"), F.col("_p.location").alias("location"),
        F.col("_p.resourceId").alias(id_col))
    rejects = parsed.where(~F.col("_p.ok")).select(
        "dataCatalogResourceName", "dataplexResourceName", "managingSystem",
        F.lit("unparseable_name").alias("reason"))
    return good, rejects


def entry_groups_in_scope(view: DataFrame, scoped_projects: DataFrame,
                          systems: tuple[str, ...] = BOTH_SYSTEMS,
                          name_from: str | None = None,
                          as_of: str | dt.date = None) -> tuple[DataFrame, DataFrame]:
    """Distinct mapped groups of the latest view date in scope and systems, with the project,
    location and id parsed from the name of ``name_from`` (default: the managing system)."""
    return _in_scope(view, scoped_projects, ENTRY_GROUP, "entryGroupId", tuple(systems),
                     name_from, as_of, [])


def tag_templates_in_scope(view: DataFrame, scoped_projects: DataFrame,
                           systems: tuple[str, ...] = BOTH_SYSTEMS,
                           name_from: str | None = None,
                           as_of: str | dt.date = None) -> tuple[DataFrame, DataFrame]:
    """As :func:`entry_groups_in_scope` for templates, keeping the public flag.  A target name
    yields location ``global``; distinctness is taken before the name is chosen."""
    return _in_scope(view, scoped_projects, TAG_TEMPLATE, "tagTemplateId", tuple(systems),
                     name_from, as_of, ["isPubliclyReadable"])


def private_templates_in_scope(snapshots: DataFrame, scoped_projects: DataFrame,
                               as_of: str | dt.date) -> DataFrame:
    """Distinct private templates (flag false, not null) of the latest date in scope; no
    mapping is needed and the managing system is ignored."""
    templates = snapshots.where(F.col("resourceType") == F.lit(TAG_TEMPLATE))
    latest = latest_on_or_before(templates, as_of, per=None)
    return (latest.where(F.col("isPubliclyReadable") == F.lit(False))
            .join(scoped_projects.select("projectId"), "projectId", "left_semi")
            .select("resourceName", "projectId", "location",
                    F.col("resourceId").alias("tagTemplateId"))
            .dropDuplicates(["resourceName"]))

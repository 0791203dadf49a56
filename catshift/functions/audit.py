"""Column expressions over data-access audit entries of the source catalog."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# The source catalog's v1 methods that the audit log keeps (30 names).
ALLOWED_METHODS = (
    "ListEntryGroups", "GetEntryGroup", "CreateEntryGroup", "UpdateEntryGroup",
    "DeleteEntryGroup", "ListEntries", "GetEntry", "LookupEntry", "CreateEntry", "UpdateEntry",
    "DeleteEntry", "GetTagTemplate", "CreateTagTemplate", "UpdateTagTemplate",
    "DeleteTagTemplate", "CreateTagTemplateField", "UpdateTagTemplateField",
    "RenameTagTemplateField", "DeleteTagTemplateField", "RenameTagTemplateFieldEnumValue",
    "ListTags", "CreateTag", "UpdateTag", "DeleteTag", "ReconcileTags", "GetIamPolicy",
    "SetIamPolicy", "ModifyEntryOverview", "ModifyEntryContacts", "SearchEntries",
)

# The v1 methods the audit log drops even if allowed (10 names).
DENIED_METHODS = (
    "StarEntry", "UnstarEntry", "TestIamPermission", "ListRelationships",
    "TestUpdateTagPermission", "ExportMetadata", "ImportEntries", "SetConfig", "RetrieveConfig",
    "RetrieveEffectiveConfig",
)

# Method-name suffixes that give a call's resource type; the first match wins, in this order.
RESOURCE_TYPE_SUFFIXES = (
    ("TagTemplate", "TAG_TEMPLATE"),
    ("TagTemplates", "TAG_TEMPLATE"),
    ("TagTemplateField", "TAG_TEMPLATE"),
    ("EntryGroup", "ENTRY_GROUP"),
    ("EntryGroups", "ENTRY_GROUP"),
    ("ListEntries", "ENTRY_GROUP"),
    ("Tag", "TAG"),
    ("Tags", "TAG"),
    ("Entry", "ENTRY"),
)


@dataclass(frozen=True)
class AuditFilter:
    """Which audit entries count as calls to the source catalog.

    ``service`` is the audited service name, ``method_prefix`` the fully qualified prefix of the
    v1 methods and ``excluded_version`` a marker of methods of a later API version, which are
    dropped.  ``exempt_principals`` drops the given principal e-mails (for example the
    migration's own service account).
    """

    service: str = "datacatalog.apis.example"
    method_prefix: str = "catalog.v1.DataCatalog."
    excluded_version: str = "catalog.v2"
    exempt_principals: tuple[str, ...] = ()

    def allowed(self) -> list[str]:
        return [self.method_prefix + m for m in ALLOWED_METHODS]

    def denied(self) -> list[str]:
        return [self.method_prefix + m for m in DENIED_METHODS]

    def condition(self, payload: Column) -> Column:
        """A filter predicate (null counts as false), a plain conjunction so that the service
        and method tests reach the Parquet scan."""
        method = payload["methodName"]
        keep = ((payload["serviceName"] == F.lit(self.service))
                & method.isin(self.allowed())
                & ~method.isin(self.denied())
                & ~F.contains(method, F.lit(self.excluded_version)))
        if self.exempt_principals:
            email = payload["authenticationInfo"]["principalEmail"]
            keep = keep & (email.isNull() | ~email.isin(list(self.exempt_principals)))
        return keep


def resource_type_of_method(method: Column) -> Column:
    """TAG_TEMPLATE, ENTRY_GROUP, TAG or ENTRY from the method suffix, else ``''``."""
    expr = None
    for suffix, kind in RESOURCE_TYPE_SUFFIXES:
        test = F.endswith(method, F.lit(suffix))
        expr = F.when(test, F.lit(kind)) if expr is None else expr.when(test, F.lit(kind))
    return expr.otherwise(F.lit(""))


def principal_of(authentication: Column) -> Column:
    """principalSubject, else ``user:`` + principalEmail; null when both are null."""
    return F.coalesce(authentication["principalSubject"],
                      F.concat(F.lit("user:"), authentication["principalEmail"]))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(day: Column) -> Column:
    """The instant 00:00 UTC of a date, independent of the session time zone."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))

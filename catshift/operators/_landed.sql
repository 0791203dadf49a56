-- Kept audit entries, one per insertId, with the UTC day of the event.
landed AS (
  SELECT insertId, "timestamp" AS ts, receiveTimestamp AS rts, protoPayload AS p,
         DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS day
  FROM raw_audit_log
  WHERE protoPayload.serviceName = 'datacatalog.apis.example'
    AND protoPayload.methodName IN (
      'catalog.v1.DataCatalog.ListEntryGroups', 'catalog.v1.DataCatalog.GetEntryGroup',
      'catalog.v1.DataCatalog.CreateEntryGroup', 'catalog.v1.DataCatalog.UpdateEntryGroup',
      'catalog.v1.DataCatalog.DeleteEntryGroup', 'catalog.v1.DataCatalog.ListEntries',
      'catalog.v1.DataCatalog.GetEntry', 'catalog.v1.DataCatalog.LookupEntry',
      'catalog.v1.DataCatalog.CreateEntry', 'catalog.v1.DataCatalog.UpdateEntry',
      'catalog.v1.DataCatalog.DeleteEntry', 'catalog.v1.DataCatalog.GetTagTemplate',
      'catalog.v1.DataCatalog.CreateTagTemplate', 'catalog.v1.DataCatalog.UpdateTagTemplate',
      'catalog.v1.DataCatalog.DeleteTagTemplate', 'catalog.v1.DataCatalog.CreateTagTemplateField',
      'catalog.v1.DataCatalog.UpdateTagTemplateField', 'catalog.v1.DataCatalog.RenameTagTemplateField',
      'catalog.v1.DataCatalog.DeleteTagTemplateField',
      'catalog.v1.DataCatalog.RenameTagTemplateFieldEnumValue', 'catalog.v1.DataCatalog.ListTags',
      'catalog.v1.DataCatalog.CreateTag', 'catalog.v1.DataCatalog.UpdateTag',
      'catalog.v1.DataCatalog.DeleteTag', 'catalog.v1.DataCatalog.ReconcileTags',
      'catalog.v1.DataCatalog.GetIamPolicy', 'catalog.v1.DataCatalog.SetIamPolicy',
      'catalog.v1.DataCatalog.ModifyEntryOverview', 'catalog.v1.DataCatalog.ModifyEntryContacts',
      'catalog.v1.DataCatalog.SearchEntries')
    AND protoPayload.methodName NOT IN (
      'catalog.v1.DataCatalog.StarEntry', 'catalog.v1.DataCatalog.UnstarEntry',
      'catalog.v1.DataCatalog.TestIamPermission', 'catalog.v1.DataCatalog.ListRelationships',
      'catalog.v1.DataCatalog.TestUpdateTagPermission', 'catalog.v1.DataCatalog.ExportMetadata',
      'catalog.v1.DataCatalog.ImportEntries', 'catalog.v1.DataCatalog.SetConfig',
      'catalog.v1.DataCatalog.RetrieveConfig', 'catalog.v1.DataCatalog.RetrieveEffectiveConfig')
    AND NOT contains(protoPayload.methodName, 'catalog.v2')
  QUALIFY row_number() OVER (PARTITION BY insertId ORDER BY receiveTimestamp) = 1
),
entries AS (
  SELECT insertId, ts, rts, day, p.resourceName AS resourceName, p.methodName AS methodName,
         coalesce(p.authenticationInfo.principalSubject,
                  'user:' || p.authenticationInfo.principalEmail) AS principal,
         coalesce(len(p.authorizationInfo), 0) AS nchecks,
         CASE
           WHEN ends_with(p.methodName, 'TagTemplate') THEN 'TAG_TEMPLATE'
           WHEN ends_with(p.methodName, 'TagTemplates') THEN 'TAG_TEMPLATE'
           WHEN ends_with(p.methodName, 'TagTemplateField') THEN 'TAG_TEMPLATE'
           WHEN ends_with(p.methodName, 'EntryGroup') THEN 'ENTRY_GROUP'
           WHEN ends_with(p.methodName, 'EntryGroups') THEN 'ENTRY_GROUP'
           WHEN ends_with(p.methodName, 'ListEntries') THEN 'ENTRY_GROUP'
           WHEN ends_with(p.methodName, 'Tag') THEN 'TAG'
           WHEN ends_with(p.methodName, 'Tags') THEN 'TAG'
           WHEN ends_with(p.methodName, 'Entry') THEN 'ENTRY'
           ELSE '' END AS resourceType,
         p.authorizationInfo AS checks
  FROM landed
),
interactions AS (
  SELECT insertId, ts, day, resourceName, resourceType, methodName, principal,
         chk.permissionType AS permissionType
  FROM (SELECT *, unnest(checks) AS chk FROM entries)
),

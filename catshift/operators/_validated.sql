-- Each delivered work item judged against its queue's required fields, enums and dates.
trimmed AS (
  SELECT messageId, attempt, queue, regexp_replace(body, '^\s+|\s+$', '', 'g') AS raw FROM task_messages
),
parsed AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS t FROM trimmed
),
typed AS (
  SELECT *,
         coalesce(json_type(t) = 'OBJECT' AND ends_with(t, '}'), false) AS is_object,
         json_extract_string(t, '$.project_id') AS project_id,
         CASE WHEN json_type(json_extract(t, '$.project_number')) IN ('BIGINT', 'UBIGINT')
              THEN json_extract_string(t, '$.project_number') END AS project_number,
         json_extract_string(t, '$.created_at') AS created_at,
         json_extract_string(t, '$.scope') AS scope,
         json_extract_string(t, '$.resource_type') AS resource_type,
         CASE WHEN json_type(json_extract(t, '$.is_public')) = 'BOOLEAN'
              THEN json_extract_string(t, '$.is_public') END AS is_public,
         json_extract_string(t, '$.location') AS location,
         json_extract_string(t, '$.resource_name') AS resource_name,
         json_type(json_extract(t, '$.resource')) = 'OBJECT' AS has_resource,
         json_extract_string(t, '$.resource.project_id') AS r_project_id,
         json_extract_string(t, '$.resource.location') AS r_location,
         json_extract_string(t, '$.resource.resource_name') AS r_resource_name,
         json_extract_string(t, '$.resource.system') AS r_system
  FROM parsed
),
judged AS (
  SELECT messageId, attempt, queue,
         CASE
           WHEN NOT is_object THEN 'unparseable'
           WHEN CASE queue
                  WHEN 'fetch-projects' THEN project_id IS NULL OR project_number IS NULL OR created_at IS NULL
                  WHEN 'fetch-resources' THEN scope IS NULL OR resource_type IS NULL OR created_at IS NULL
                       OR (resource_type = 'tag_template' AND is_public IS NULL)
                  WHEN 'find-resource-names' THEN resource_type IS NULL OR NOT coalesce(has_resource, false)
                       OR r_project_id IS NULL OR r_location IS NULL OR r_resource_name IS NULL
                  WHEN 'transfer-resources' THEN resource_type IS NULL OR NOT coalesce(has_resource, false)
                       OR r_project_id IS NULL OR r_location IS NULL OR r_resource_name IS NULL
                  WHEN 'fetch-policies' THEN resource_type IS NULL OR NOT coalesce(has_resource, false)
                       OR r_project_id IS NULL OR r_location IS NULL OR r_resource_name IS NULL
                       OR created_at IS NULL OR r_system IS NULL
                  WHEN 'convert-private-tag-templates' THEN project_id IS NULL OR location IS NULL
                       OR resource_name IS NULL
                  ELSE false END THEN 'missing_field'
           WHEN CASE queue
                  WHEN 'fetch-resources' THEN resource_type NOT IN ('entry_group', 'tag_template')
                  WHEN 'find-resource-names' THEN resource_type NOT IN ('EntryGroup', 'TagTemplate')
                  WHEN 'transfer-resources' THEN resource_type NOT IN ('EntryGroup', 'TagTemplate')
                  WHEN 'fetch-policies' THEN resource_type NOT IN ('EntryGroup', 'TagTemplate')
                       OR r_system NOT IN ('DATA_CATALOG', 'DATAPLEX')
                  ELSE false END THEN 'bad_enum'
           WHEN queue IN ('fetch-projects', 'fetch-resources', 'fetch-policies')
                AND NOT coalesce(regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}$')
                                 AND try_strptime(created_at, '%Y-%m-%d') IS NOT NULL, false)
             THEN 'bad_date'
         END AS reason
  FROM typed
),

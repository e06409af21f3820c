"""Reference SQL (DuckDB dialect) stating what the configuration audit jobs return.

Each constant is one query over the source tables registered as views
under their own names; the tests compare them with the Spark jobs. Audits
that compare JSON documents as values have no entry here: their Spark
results are checked against hand-made cases instead.
"""

_MATCH_NAME = "CASE WHEN resource_type = 'external_location' THEN replace(resource_name, '-', '_') ELSE resource_name END"

_LATEST = """latest AS (
  SELECT identifier, resource_type, account_id, region, properties, policy, arn,
         timezone('UTC', captured_at) AS captured_at
  FROM (SELECT *, row_number() OVER (PARTITION BY resource_type, identifier
                                     ORDER BY captured_at DESC, account_id DESC, region DESC,
                                              properties DESC, policy DESC, arn DESC) AS rn
        FROM config_actual)
  WHERE rn = 1)"""

_DECLARED = f"""declared AS (
  SELECT DISTINCT resource_type, {_MATCH_NAME} AS identifier FROM config_desired)"""

_CHANGES = f"""keyed_changes AS (
  SELECT *, {_MATCH_NAME} AS identifier FROM config_changes)"""


def _deciding(actions: str) -> str:
    return f"""deciding AS (
  SELECT resource_type, identifier, action, properties AS chg_properties, policy AS chg_policy,
         change_id AS chg_id
  FROM (SELECT *, row_number() OVER (PARTITION BY resource_type, identifier
                                     ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM keyed_changes WHERE action IN ({actions}))
  WHERE rn = 1)"""


_MERGED = """SELECT coalesce(l.resource_type, d.resource_type) AS resource_type,
  coalesce(l.identifier, d.identifier) AS identifier,
  CASE WHEN d.chg_id IS NOT NULL THEN d.chg_properties ELSE l.properties END AS properties,
  CASE WHEN d.chg_id IS NOT NULL THEN d.chg_policy ELSE l.policy END AS policy,
  d.chg_id AS last_change_id
FROM latest l FULL OUTER JOIN deciding d
  ON l.resource_type = d.resource_type AND l.identifier = d.identifier
WHERE d.action IS NULL OR d.action <> 'delete'"""

LATEST_ACTUAL_CONFIG_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"

RESOURCE_EXISTENCE_SQL = f"""SELECT d.resource_id, d.resource_type, d.resource_name,
  count(a.identifier) AS n_actual, count(a.identifier) > 0 AS exists
FROM config_desired d LEFT JOIN config_actual a
  ON a.resource_type = d.resource_type
 AND a.identifier = CASE WHEN d.resource_type = 'external_location'
                         THEN replace(d.resource_name, '-', '_') ELSE d.resource_name END
GROUP BY d.resource_id, d.resource_type, d.resource_name"""

EXTERNAL_LOCATION_MATCH_SQL = """SELECT d.resource_id, d.resource_name, replace(d.resource_name, '-', '_') AS location_name,
  count(a.identifier) AS n_actual, count(a.identifier) > 0 AS exists
FROM config_desired d LEFT JOIN config_actual a
  ON a.resource_type = 'external_location' AND a.identifier = replace(d.resource_name, '-', '_')
WHERE d.resource_type = 'external_location'
GROUP BY d.resource_id, d.resource_name"""

UNMANAGED_RESOURCES_SQL = f"""WITH {_LATEST}, {_DECLARED}
SELECT l.resource_type, l.identifier, l.account_id, l.captured_at FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.resource_type = l.resource_type AND d.identifier = l.identifier)"""

TEARDOWN_CONFIG_SQL = f"""WITH {_LATEST}, {_DECLARED}
SELECT l.resource_type, l.identifier, l.properties, l.policy FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM declared d WHERE d.resource_type = l.resource_type AND d.identifier = l.identifier)"""

APPLY_CONFIG_DELETES_SQL = f"""WITH {_LATEST}, {_CHANGES}
SELECT l.resource_type, l.identifier, l.properties, l.policy FROM latest l
WHERE NOT EXISTS (SELECT 1 FROM keyed_changes c WHERE c.action = 'delete'
                  AND c.resource_type = l.resource_type AND c.identifier = l.identifier)"""

APPLY_CONFIG_UPSERTS_SQL = "WITH " + ", ".join([_LATEST, _CHANGES, _deciding("'create', 'update'")]) + "\n" + _MERGED

APPLY_CONFIG_CHANGES_SQL = (
    "WITH " + ", ".join([_LATEST, _CHANGES, _deciding("'create', 'update', 'delete'")]) + "\n" + _MERGED
)

GROUP_MEMBER_LISTS_SQL = """WITH req AS (SELECT DISTINCT group_name, account_id, user_name FROM group_requests),
groups AS (SELECT DISTINCT group_name, account_id FROM group_requests),
ids AS (
  SELECT r.group_name, r.account_id, list_sort(list_distinct(list(u.user_id))) AS ids
  FROM req r JOIN account_users u ON u.account_id = r.account_id AND u.user_name = r.user_name
  GROUP BY r.group_name, r.account_id)
SELECT g.group_name, g.account_id,
  CASE WHEN i.ids IS NULL THEN '[]'
       ELSE '[' || array_to_string(list_transform(i.ids, lambda x: '{"value":' || CAST(x AS VARCHAR) || '}'), ',') || ']'
  END AS members,
  coalesce(len(i.ids), 0) AS n_members
FROM groups g LEFT JOIN ids i ON i.group_name = g.group_name AND i.account_id = g.account_id"""

WORKSPACE_URLS_SQL = """SELECT resource_id, name AS deployment_name,
  'https://' || name || '.cloud.example.test' AS workspace_url
FROM (SELECT resource_id,
        CASE WHEN json_valid(properties) AND json_type(properties, '$.deployment_name') = 'VARCHAR'
             THEN json_extract_string(properties, '$.deployment_name') END AS name
      FROM config_desired WHERE resource_type = 'workspace')"""

CONFIG_HISTORY_SQL = f"""WITH {_CHANGES},
counted AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY resource_type, identifier ORDER BY changed_at) AS next_at
  FROM (SELECT *, row_number() OVER (PARTITION BY resource_type, identifier, changed_at ORDER BY change_id DESC) AS rn
        FROM keyed_changes WHERE action IN ('create', 'update', 'delete'))
  WHERE rn = 1)
SELECT resource_type, identifier, change_id, properties, policy,
  timezone('UTC', changed_at) AS valid_from, timezone('UTC', next_at) AS valid_to
FROM counted WHERE action <> 'delete'"""

GROUP_MEMBERSHIP_PATCHES_SQL = f"""SELECT d.resource_id AS group_id, d.account_id,
  '["urn:ietf:params:scim:api:messages:2.0:PatchOp"]' AS schemas,
  '[{{"op":"replace","path":"members","value":' || m.members || '}}]' AS operations
FROM config_desired d JOIN ({GROUP_MEMBER_LISTS_SQL}) m
  ON m.group_name = d.resource_name AND m.account_id = d.account_id
WHERE d.resource_type = 'group'"""


def _bucket(table: str) -> str:
    path = "'$.root_bucket_info.bucket_name'"
    return (
        f"(CASE WHEN json_valid({table}.properties) AND json_type({table}.properties, {path}) = 'VARCHAR' "
        f"THEN json_extract_string({table}.properties, {path}) END)"
    )


STORAGE_CONFIGURATION_EXPORTS_SQL = f"""WITH {_LATEST}
SELECT d.resource_id, {_bucket("d")} AS bucket_name, l.identifier, l.arn
FROM config_desired d JOIN latest l
  ON l.resource_type = d.resource_type AND l.identifier = d.resource_name AND l.account_id = d.account_id
 AND {_bucket("l")} = {_bucket("d")}
WHERE d.resource_type = 'storage_configuration'"""

-- Current inventory positions and their health, computed relationally in DuckDB
-- from the raw feed and the registry.  Used to check the Spark jobs.
-- The registry's mapping transforms are applied by name (the ones the registry holds).
WITH feed AS (
    SELECT topic, "partition", "offset", "timestamp",
           split_part(topic, '.', 1) AS tenant_id,
           CASE WHEN suffix(topic, '.sap.inventory') THEN 'sap_erp'
                WHEN suffix(topic, '.wms.inventory') THEN 'wms_cloud' END AS source_system,
           try(decode(value)) AS v
    FROM inventory_feed
),
checked AS (
    SELECT * REPLACE (CASE WHEN json_valid(v) THEN v END AS v) FROM feed
),
decoded AS (
    SELECT * REPLACE (CASE WHEN is_obj THEN v END AS v)
    FROM (SELECT *, coalesce(json_type(v) = 'OBJECT', false) AS is_obj FROM checked)
),
fields AS (
    SELECT tenant_id, source_system, topic, "partition", "offset", "timestamp", is_obj,
           CASE WHEN source_system = 'sap_erp' THEN json_extract_string(v, '$.MATNR') END AS MATNR,
           CASE WHEN source_system = 'sap_erp' THEN json_extract_string(v, '$.LGORT') END AS LGORT,
           CASE WHEN source_system = 'sap_erp' AND json_type(v, '$.LABST') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(v, '$.LABST') AS INTEGER) END AS LABST,
           CASE WHEN source_system = 'sap_erp' AND json_type(v, '$.EINME') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(v, '$.EINME') AS INTEGER) END AS EINME,
           CASE WHEN source_system = 'sap_erp' AND json_type(v, '$.LBKUM') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(json_extract_string(v, '$.LBKUM') AS INTEGER) END AS LBKUM,
           CASE WHEN source_system = 'sap_erp' THEN json_extract_string(v, '$.DLINL') END AS DLINL,
           CASE WHEN source_system = 'wms_cloud' THEN json_extract_string(v, '$.item') END AS item,
           CASE WHEN source_system = 'wms_cloud' THEN json_extract_string(v, '$.site') END AS site,
           CASE WHEN source_system = 'wms_cloud' THEN json_extract_string(v, '$.on_hand') END AS on_hand,
           CASE WHEN source_system = 'wms_cloud' THEN json_extract_string(v, '$.allocated') END AS allocated,
           CASE WHEN source_system = 'wms_cloud' THEN json_extract_string(v, '$.free') END AS free,
           CASE WHEN source_system = 'wms_cloud' THEN json_extract_string(v, '$.counted') END AS counted,
           json_extract_string(v, '$._source_system') AS _source_system,
           json_extract_string(v, '$._tenant_id') AS _tenant_id,
           json_extract_string(v, '$._region') AS _region,
           json_extract_string(v, '$._country') AS _country,
           json_extract_string(v, '$._extracted_at') AS _extracted_at,
           json_extract_string(v, '$._batch_id') AS _batch_id
    FROM decoded
),
bronze AS (
    SELECT * FROM fields
    WHERE is_obj
      AND ((source_system = 'sap_erp' AND MATNR IS NOT NULL AND LGORT IS NOT NULL)
        OR (source_system = 'wms_cloud' AND item IS NOT NULL AND site IS NOT NULL))
      AND _tenant_id IS NOT NULL AND _tenant_id = tenant_id
),
active_object AS (
    SELECT id AS object_id, tenant_id FROM business_objects
    WHERE name = 'Inventory' AND is_active
    QUALIFY row_number() OVER (PARTITION BY tenant_id ORDER BY id DESC) = 1
),
by_source_field AS (
    SELECT a.tenant_id, m.id, m.source_system, m.source_field, m.target_field, m.transform
    FROM source_mappings m JOIN active_object a ON m.object_id = a.object_id
    WHERE (m.source_system = 'sap_erp' AND m.source_field IN ('MATNR', 'LGORT', 'LABST', 'EINME', 'LBKUM', 'DLINL'))
       OR (m.source_system = 'wms_cloud' AND m.source_field IN ('item', 'site', 'on_hand', 'allocated', 'free', 'counted'))
    QUALIFY row_number() OVER (PARTITION BY a.tenant_id, m.source_system, m.source_field ORDER BY m.id DESC) = 1
),
winning AS (
    SELECT * FROM by_source_field
    QUALIFY row_number() OVER (PARTITION BY tenant_id, source_system, target_field ORDER BY id DESC) = 1
),
long_values AS (
    SELECT tenant_id, source_system, topic, "partition", "offset", field, value
    FROM (SELECT tenant_id, source_system, topic, "partition", "offset",
                 MATNR, LGORT, CAST(LABST AS VARCHAR) AS LABST, CAST(EINME AS VARCHAR) AS EINME,
                 CAST(LBKUM AS VARCHAR) AS LBKUM, DLINL, item, site, on_hand, allocated, free, counted
          FROM bronze)
    UNPIVOT INCLUDE NULLS (value FOR field IN (MATNR, LGORT, LABST, EINME, LBKUM, DLINL,
                                               item, site, on_hand, allocated, free, counted))
),
mapped_long AS (
    SELECT l.tenant_id, l.topic, l."partition", l."offset", w.target_field,
           CASE
               WHEN w.transform IS NULL THEN l.value
               WHEN w.transform = 'upper(trim(site))' THEN upper(trim(l.value))
               WHEN w.transform = 'lower(LAND1)' THEN lower(l.value)
               WHEN w.transform IN ('cast(LABST as int)', 'cast(on_hand as int)') THEN
                   CASE WHEN regexp_full_match(trim(l.value), '[+-]?[0-9]+(\.[0-9]*)?')
                        THEN CAST(TRY_CAST(split_part(trim(l.value), '.', 1) AS INTEGER) AS VARCHAR) END
           END AS value
    FROM long_values l
    JOIN winning w ON w.tenant_id = l.tenant_id AND w.source_system = l.source_system AND w.source_field = l.field
),
declared AS (
    SELECT a.tenant_id, f.name, lower(f.data_type) AS data_type, f.is_required
    FROM object_fields f JOIN active_object a ON f.object_id = a.object_id
),
typed_long AS (
    SELECT m.*, d.data_type FROM mapped_long m
    LEFT JOIN declared d ON d.tenant_id = m.tenant_id AND d.name = m.target_field
),
typed AS (
    SELECT b.tenant_id, b.topic, b."partition", b."offset", b."timestamp",
           b._source_system, b._region, b._country, b._extracted_at, b._batch_id,
           max(CASE WHEN t.target_field = 'product_sku' THEN t.value END) AS product_sku,
           max(CASE WHEN t.target_field = 'warehouse_code' THEN t.value END) AS warehouse_code,
           max(CASE WHEN t.target_field = 'quantity' AND regexp_full_match(t.value, '[+-]?[0-9]+')
                    THEN TRY_CAST(t.value AS INTEGER) END) AS quantity,
           max(CASE WHEN t.target_field = 'reserved_qty' AND regexp_full_match(t.value, '[+-]?[0-9]+')
                    THEN TRY_CAST(t.value AS INTEGER) END) AS reserved_qty,
           max(CASE WHEN t.target_field = 'available_qty' AND regexp_full_match(t.value, '[+-]?[0-9]+')
                    THEN TRY_CAST(t.value AS INTEGER) END) AS available_qty,
           max(CASE WHEN t.target_field = 'last_counted'
                     AND regexp_full_match(t.value, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?')
                    THEN TRY_CAST(replace(replace(t.value, 'T', ' '), 'Z', '') AS TIMESTAMP) END) AS last_counted
    FROM bronze b
    LEFT JOIN typed_long t ON t.topic = b.topic AND t."partition" = b."partition" AND t."offset" = b."offset"
    GROUP BY ALL
),
filled AS (
    SELECT * REPLACE (coalesce(available_qty, quantity - reserved_qty) AS available_qty) FROM typed
),
valid AS (
    SELECT *,
           CASE WHEN regexp_full_match(_extracted_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z?')
                THEN TRY_CAST(replace(replace(_extracted_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS extracted_ts
    FROM filled
    WHERE product_sku IS NOT NULL AND warehouse_code IS NOT NULL AND quantity IS NOT NULL
),
positions AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY tenant_id, product_sku, warehouse_code
        ORDER BY extracted_ts DESC NULLS LAST, quantity DESC NULLS LAST,
                 reserved_qty DESC NULLS LAST, available_qty DESC NULLS LAST) = 1
),
health AS (
    SELECT *,
           CASE WHEN quantity > 0 THEN quantity / 30.0 ELSE 0.0 END AS daily_demand_estimate,
           CASE WHEN quantity > 0 THEN round(quantity / (quantity / 30.0), 1) ELSE 0.0 END AS coverage_days
    FROM positions
),
health_status AS (
    SELECT *,
           CASE WHEN quantity = 0 THEN 'OUT_OF_STOCK'
                WHEN coverage_days <= 7 THEN 'CRITICAL'
                WHEN coverage_days <= 14 THEN 'LOW'
                WHEN coverage_days >= 90 THEN 'OVERSTOCKED'
                ELSE 'HEALTHY' END AS stock_status,
           coverage_days <= 7 AS risk_flag
    FROM health
)

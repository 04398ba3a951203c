"""Reference SQL (DuckDB dialect) stating what some registry queries return.

The statements read the listing tables as views named ``landed_files``,
``archived_files`` and ``publish_targets``.  They restate the rules directly,
without Spark: the current delivery of each path, the validity rules of an
export document, and the cell of a named column found by position in the
renamed header.  The tests run them in DuckDB and compare with the Spark jobs.
"""

# Current files, their reason for being set aside (NULL when loadable), the
# loadable documents with cleaned header names, and one row per data row with
# the cells of the columns the reports read.
CURRENT_RECORDS = r"""
WITH cur AS (
  SELECT path, modified_at, length, body FROM (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS rn FROM landed_files)
  WHERE rn = 1
), scan AS (
  SELECT path, modified_at, length, body,
    CASE
      WHEN body IS NULL OR trim(body, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN 'empty'
      WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'not_json'
      WHEN json_type(body, '$.data') IS DISTINCT FROM 'ARRAY'
        OR NOT coalesce(list_bool_and(list_transform(json_extract(body, '$.data[*]'),
                                                      lambda x: json_type(x) = 'ARRAY')), true) THEN 'no_rows'
      WHEN json_type(body, '$.meta.view.columns') IS DISTINCT FROM 'ARRAY'
        OR NOT coalesce(list_bool_and(list_transform(json_extract(body, '$.meta.view.columns[*]'),
             lambda c: json_type(c) = 'OBJECT' AND coalesce(json_type(c, '$.name') = 'VARCHAR', false))), true) THEN 'no_header'
    END AS reason
  FROM cur
), docs AS (
  SELECT path, body,
    list_transform(json_extract_string(body, '$.meta.view.columns[*].name'),
                   lambda n: regexp_replace(n, '[^A-Za-z0-9_]+', '_', 'g')) AS clean
  FROM scan WHERE reason IS NULL
), slots AS (
  SELECT path, body,
    json_extract_string(body, '$.meta.view.id') AS view_id,
    CAST(json_extract(body, '$.meta.view.rowsUpdatedAt') AS BIGINT) AS export_time,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'vehicle_id')] = 'Vehicle_Id'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'vehicle_id') END AS p_vehicle,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'make')] = 'Make'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'make') END AS p_make,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'model')] = 'Model'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'model') END AS p_model,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'electric_vehicle_type')] = 'Electric_Vehicle_Type'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'electric_vehicle_type') END AS p_type,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'electric_range')] = 'Electric_Range'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'electric_range') END AS p_range,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'region')] = 'Region'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'region') END AS p_region,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'incentive_eligibility')] = 'Incentive_Eligibility'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'incentive_eligibility') END AS p_elig,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'town')] = 'Town'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'town') END AS p_town,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'model_year')] = 'Model_Year'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'model_year') END AS p_year,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'base_price')] = 'Base_Price'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'base_price') END AS p_price,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'district')] = 'District'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'district') END AS p_district,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'utility')] = 'Utility'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'utility') END AS p_utility,
    CASE WHEN clean[list_position(list_transform(clean, lambda n: lower(n)), 'registered_on')] = 'Registered_On'
         THEN list_position(list_transform(clean, lambda n: lower(n)), 'registered_on') END AS p_registered
  FROM docs
), rows_ AS (
  SELECT path, p_vehicle, p_make, p_model, p_type, p_range, p_region, p_elig,
         p_town, p_year, p_price, p_district, p_utility, p_registered, view_id, export_time,
         unnest(json_extract(body, '$.data[*]')) AS r,
         generate_subscripts(json_extract(body, '$.data[*]'), 1) - 1 AS pos
  FROM slots
), recs AS (
  SELECT path AS source_file, view_id, export_time, pos,
    json_extract_string(r, '$[' || (p_vehicle - 1) || ']') AS vehicle_id,
    json_extract_string(r, '$[' || (p_make - 1) || ']') AS make,
    json_extract_string(r, '$[' || (p_model - 1) || ']') AS model,
    json_extract_string(r, '$[' || (p_type - 1) || ']') AS ev_type,
    json_extract_string(r, '$[' || (p_range - 1) || ']') AS range_text,
    json_extract_string(r, '$[' || (p_region - 1) || ']') AS region,
    json_extract_string(r, '$[' || (p_elig - 1) || ']') AS eligibility,
    json_extract_string(r, '$[' || (p_town - 1) || ']') AS town,
    json_extract_string(r, '$[' || (p_year - 1) || ']') AS model_year_text,
    json_extract_string(r, '$[' || (p_price - 1) || ']') AS price_text,
    json_extract_string(r, '$[' || (p_district - 1) || ']') AS district_text,
    json_extract_string(r, '$[' || (p_utility - 1) || ']') AS utility,
    json_extract_string(r, '$[' || (p_registered - 1) || ']') AS registered_text
  FROM rows_
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(range_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
         THEN TRY_CAST(trunc(TRY_CAST(trim(range_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DECIMAL(38,10))) AS INTEGER)
    END AS r_int,
    CASE WHEN regexp_full_match(trim(model_year_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{4}')
         THEN CAST(trim(model_year_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS model_year,
    CASE WHEN contains(lower(ev_type), 'phev') THEN 'PHEV' WHEN contains(lower(ev_type), 'bev') THEN 'BEV'
         ELSE 'unknown' END AS ev_class,
    CASE WHEN regexp_full_match(registered_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(registered_text, '%Y-%m-%d') AS DATE)
         WHEN regexp_full_match(registered_text, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN CAST(try_strptime(registered_text, '%m/%d/%Y') AS DATE)
    END AS registered_on,
    CASE WHEN regexp_full_match(trim(price_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]+')
         THEN TRY_CAST(trim(price_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS BIGINT) END AS price,
    CASE WHEN regexp_full_match(trim(district_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '[0-9]{1,3}')
         THEN CAST(trim(district_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS INTEGER) END AS district
  FROM recs
)
"""

# One row per loadable current file with the values the dataset reports use.
FILE_FACTS = CURRENT_RECORDS + r""", facts AS (
  SELECT path, modified_at,
    json_extract_string(body, '$.meta.view.id') AS view_id,
    CAST(json_extract(body, '$.meta.view.rowsUpdatedAt') AS BIGINT) AS export_time,
    json_extract_string(body, '$.meta.view.name') AS view_name,
    json_extract_string(body, '$.meta.view.owner.id') AS owner_id,
    json_extract_string(body, '$.meta.view.owner.displayName') AS owner_name,
    json_array_length(body, '$.data')::BIGINT AS n_rows,
    json_extract_string(body, '$.meta.view.columns[*].name') AS header
  FROM scan WHERE reason IS NULL
)
"""

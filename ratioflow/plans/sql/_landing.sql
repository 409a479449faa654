-- Landing files split, unquoted and checked, shared by the landing reference queries.
csv_split AS (
  SELECT file_name, line_no, line,
    CASE WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'premium_payments') THEN 'premium_payments'
         WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'policies') THEN 'policies'
         WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'claims') THEN 'claims' END AS kind,
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1) AS fields
  FROM landing_csv_lines
),
csv_unquoted AS (
  SELECT *, list_transform(fields, lambda f: CASE WHEN regexp_full_match(f, '"(?:[^"]|"")*"')
                                             THEN replace(f[2:-2], '""', '"') ELSE f END) AS unq
  FROM csv_split
),
csv_values AS (
  SELECT *, list_transform(unq, lambda u: CASE WHEN u = '' OR u IN ('NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan',
    '-NaN', '-nan', 'None', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL
    ELSE u END) AS vals
  FROM csv_unquoted
),
csv_headers AS (
  SELECT file_name, kind, unq AS names,
    NOT list_has_all(CASE kind
      WHEN 'policies' THEN ['policy_id', 'issue_date', 'state', 'product', 'face_amount', 'annual_premium', 'policyholder_id', 'status']
      WHEN 'premium_payments' THEN ['policy_id', 'payment_date', 'amount', 'payment_method']
      ELSE []::VARCHAR[] END, unq) AS has_unknown
  FROM csv_values WHERE line_no = 1
),
csv_rows AS (
  SELECT d.file_name, d.line_no, h.kind,
    len(d.fields) <> len(h.names) OR array_to_string(d.fields, ',') <> d.line AS bad_shape,
    CASE WHEN list_position(h.names, 'policy_id') > 0 THEN d.vals[list_position(h.names, 'policy_id')] END AS policy_id,
    CASE WHEN list_position(h.names, 'issue_date') > 0 THEN d.vals[list_position(h.names, 'issue_date')] END AS issue_date,
    CASE WHEN list_position(h.names, 'state') > 0 THEN d.vals[list_position(h.names, 'state')] END AS state,
    CASE WHEN list_position(h.names, 'product') > 0 THEN d.vals[list_position(h.names, 'product')] END AS product,
    CASE WHEN list_position(h.names, 'face_amount') > 0 THEN d.vals[list_position(h.names, 'face_amount')] END AS face_amount,
    CASE WHEN list_position(h.names, 'annual_premium') > 0 THEN d.vals[list_position(h.names, 'annual_premium')] END AS annual_premium,
    CASE WHEN list_position(h.names, 'policyholder_id') > 0 THEN d.vals[list_position(h.names, 'policyholder_id')] END AS policyholder_id,
    CASE WHEN list_position(h.names, 'status') > 0 THEN d.vals[list_position(h.names, 'status')] END AS status,
    CASE WHEN list_position(h.names, 'payment_date') > 0 THEN d.vals[list_position(h.names, 'payment_date')] END AS payment_date,
    CASE WHEN list_position(h.names, 'amount') > 0 THEN d.vals[list_position(h.names, 'amount')] END AS amount,
    CASE WHEN list_position(h.names, 'payment_method') > 0 THEN d.vals[list_position(h.names, 'payment_method')] END AS payment_method
  FROM csv_values d JOIN csv_headers h USING (file_name)
  WHERE d.line_no > 1
),
csv_typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(issue_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(issue_date AS DATE) END AS t_issue_date,
    CASE WHEN regexp_full_match(payment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(payment_date AS DATE) END AS t_payment_date,
    CASE WHEN regexp_full_match(face_amount, '[-+]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(face_amount AS DECIMAL(18,2)) END AS t_face_amount,
    CASE WHEN regexp_full_match(annual_premium, '[-+]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(annual_premium AS DECIMAL(18,2)) END AS t_annual_premium,
    CASE WHEN regexp_full_match(amount, '[-+]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS t_amount
  FROM csv_rows
),
csv_checks AS (
  SELECT h.file_name, h.kind, COALESCE(r.n_rows, 0) AS n_rows,
    CASE WHEN h.has_unknown OR h.kind IS NULL OR h.kind = 'claims' THEN 'unknown_column'
         WHEN COALESCE(r.any_bad, false) THEN 'unparsable_value' END AS problem
  FROM csv_headers h LEFT JOIN (
    SELECT file_name, COUNT(*) AS n_rows,
      bool_or(bad_shape OR (issue_date IS NOT NULL AND t_issue_date IS NULL)
              OR (payment_date IS NOT NULL AND t_payment_date IS NULL)
              OR (face_amount IS NOT NULL AND t_face_amount IS NULL)
              OR (annual_premium IS NOT NULL AND t_annual_premium IS NULL)
              OR (amount IS NOT NULL AND t_amount IS NULL)) AS any_bad
    FROM csv_typed GROUP BY file_name
  ) r USING (file_name)
),
json_parsed AS (
  SELECT file_name,
    CASE WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'premium_payments') THEN 'premium_payments'
         WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'policies') THEN 'policies'
         WHEN starts_with(regexp_extract(file_name, '([^/]*)$', 1), 'claims') THEN 'claims' END AS kind,
    CASE WHEN json_valid(body) AND json_type(body::JSON) = 'ARRAY' THEN json_extract(body::JSON, '$[*]') END AS objs
  FROM landing_claim_json
),
json_shaped AS (
  SELECT *, objs IS NULL OR NOT COALESCE(list_bool_and(list_transform(objs, lambda o: json_type(o) = 'OBJECT')), true)
    AS bad_json
  FROM json_parsed
),
json_checks AS (
  SELECT file_name, kind, CASE WHEN NOT bad_json THEN len(objs) END AS n_rows,
    CASE WHEN bad_json THEN 'bad_json'
         WHEN NOT COALESCE(list_bool_and(list_transform(objs, lambda o: list_has_all(
           ['claim_id', 'policy_id', 'loss_date', 'reported_date', 'paid_amount', 'cause'], json_keys(o)))), true)
           THEN 'unknown_column'
         WHEN COALESCE(list_bool_or(list_transform(objs, lambda o:
              (json_extract_string(o, '$.loss_date') IS NOT NULL AND (NOT regexp_full_match(json_extract_string(o, '$.loss_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(json_extract_string(o, '$.loss_date') AS DATE) IS NULL))
           OR (json_extract_string(o, '$.reported_date') IS NOT NULL AND (NOT regexp_full_match(json_extract_string(o, '$.reported_date'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(json_extract_string(o, '$.reported_date') AS DATE) IS NULL))
           OR (json_extract_string(o, '$.paid_amount') IS NOT NULL AND (NOT regexp_full_match(json_extract_string(o, '$.paid_amount'), '[-+]?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?') OR TRY_CAST(json_extract_string(o, '$.paid_amount') AS DECIMAL(18,2)) IS NULL))
         )), false) THEN 'unparsable_value' END AS problem
  FROM json_shaped
)

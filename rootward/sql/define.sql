-- Defines the level job and the questions in the current database: a final layer that has its cost table.
BEGIN
  CREATE VIEW IF NOT EXISTS costcenter AS
  SELECT costcenterid AS id, string(NULL) AS name, array(costcenterid) AS hierarchy FROM cost WHERE false;

  -- SQL cannot list tables, so its jobs note what they publish.
  CREATE TABLE IF NOT EXISTS sql_jobs__published (table_name STRING, stored_in STRING) USING parquet;

  CREATE OR REPLACE FUNCTION new_version(target STRING) RETURNS STRING
  COMMENT 'The name of the Parquet table that takes the next content of a table.'
  RETURN CASE
    WHEN target RLIKE r'\A[A-Za-z][A-Za-z0-9]*(_[A-Za-z0-9]+)*\z'
    THEN format_string('%s.%s__%x', current_schema(), lower(target), unix_micros(current_timestamp()))
    ELSE raise_error('The target is not a plain name of letters, digits and single underscores.')
  END;

  CREATE OR REPLACE FUNCTION publication(target STRING, content STRING, shown STRING) RETURNS ARRAY<STRING>
  COMMENT 'The statements that swap a new content in. The one it replaces stays for its readers until the next swap.'
  RETURN array_compact(array(
    format_string('CREATE VIEW IF NOT EXISTS %s AS SELECT %s FROM %s', target, shown, content),
    format_string('ALTER VIEW %s AS SELECT %s FROM %s', target, shown, content),
    format_string('INSERT INTO sql_jobs__published VALUES (%s, %s)', quote(lower(target)), quote(content)),
    'DROP TABLE IF EXISTS ' || (
      SELECT get(sort_array(collect_list(stored_in), false), 1)
      FROM sql_jobs__published WHERE table_name = lower(target)
    )
  ));

  CREATE OR REPLACE FUNCTION level_job(target STRING) RETURNS ARRAY<STRING>
  COMMENT 'The statements that replace a table with one row per path and one column per level.'
  RETURN array_prepend(
    publication(target, new_version(target), '*'),
    format_string('CREATE TABLE %s USING parquet AS SELECT id, %s FROM costcenter', new_version(target), (
      SELECT concat_ws(', ', transform(levels, n -> format_string('get(hierarchy, %d) AS level%d', n - 1, n)))
      FROM (SELECT sequence(1, coalesce(max(size(hierarchy)), 1)) AS levels FROM costcenter)
    ))
  );

  CREATE OR REPLACE FUNCTION find_nodes(wanted STRING) RETURNS TABLE
  COMMENT 'The paths of the cost centers with exactly this name.'
  RETURN SELECT * FROM costcenter WHERE name = wanted;

  CREATE OR REPLACE FUNCTION ancestors(wanted STRING) RETURNS TABLE
  COMMENT 'Every id on the paths of the cost centers with this name, with its level from 1.'
  RETURN SELECT id, name, ancestor_id, place + 1L AS level
  FROM costcenter LATERAL VIEW posexplode(hierarchy) AS place, ancestor_id WHERE name = wanted;

  CREATE OR REPLACE FUNCTION subtree(node STRING, include_self BOOLEAN DEFAULT true) RETURNS TABLE
  COMMENT 'The paths that run through a node.'
  RETURN SELECT * FROM costcenter WHERE array_contains(hierarchy, node) AND (include_self OR id <> node);

  CREATE OR REPLACE FUNCTION facts_under(node STRING, include_self BOOLEAN DEFAULT false) RETURNS TABLE
  COMMENT 'The postings below a node, once per path.'
  RETURN SELECT cost.* FROM cost JOIN costcenter center ON center.id = cost.costcenterid
  WHERE array_contains(hierarchy, node) AND (include_self OR center.id <> node);

  CREATE OR REPLACE FUNCTION own_totals() RETURNS TABLE
  COMMENT 'Each path with the sum of the postings at its end, if there are any. They are summed before the join.'
  RETURN SELECT id, hierarchy, amount
  FROM costcenter JOIN (SELECT costcenterid AS id, sum(amount) AS amount FROM cost GROUP BY costcenterid) USING (id);

  CREATE OR REPLACE FUNCTION total_under(node STRING, include_self BOOLEAN DEFAULT false) RETURNS TABLE
  COMMENT 'One row with the sum of the postings below a node, which is null without any.'
  RETURN SELECT sum(amount) AS total FROM own_totals()
  WHERE array_contains(hierarchy, node) AND (include_self OR id <> node);

  CREATE OR REPLACE FUNCTION rollup_all() RETURNS TABLE
  COMMENT 'The sum at or below every cost center that has any postings.'
  RETURN SELECT ancestor_id, sum(amount) AS total
  FROM own_totals() LATERAL VIEW explode(hierarchy) AS ancestor_id GROUP BY ancestor_id;
END

-- Replaces the path table with the paths of the adjacency list that the argument "nodes" names.
-- Each level is one join and one partition, so neither rows nor depth have the limits of a recursive query.
-- A reachable loop fails the script and leaves the earlier table in place.
BEGIN
  DECLARE new_paths STRING;
  DECLARE steps ARRAY<STRING>;
  DECLARE reached INT DEFAULT 1;
  SET new_paths = new_version('costcenter');

  CREATE TABLE IDENTIFIER(new_paths) USING parquet PARTITIONED BY (depth)
  OPTIONS ('parquet.bloom.filter.enabled#name' 'true', 'parquet.bloom.filter.adaptive.enabled' 'true')
  AS SELECT id, name, array(id) AS hierarchy, 1 AS depth
  FROM IDENTIFIER(:nodes) WHERE id IS NOT NULL AND parentid IS NULL;

  WHILE EXISTS (SELECT 1 FROM IDENTIFIER(new_paths) WHERE depth = reached) DO
    INSERT INTO IDENTIFIER(new_paths)
    SELECT
      child.id,
      child.name,
      CASE
        WHEN array_contains(above.hierarchy, child.id)
        THEN raise_error('The hierarchy runs in a loop at ' || concat_ws(' > ', above.hierarchy, child.id))
        ELSE array_append(above.hierarchy, child.id)
      END,
      reached + 1
    FROM IDENTIFIER(new_paths) above JOIN IDENTIFIER(:nodes) child ON child.parentid = above.id
    WHERE above.depth = reached AND child.id IS NOT NULL;
    SET reached = reached + 1;
  END WHILE;

  SET steps = publication('costcenter', new_paths, 'id, name, hierarchy');
  FOR job AS SELECT explode(steps) AS step DO
    EXECUTE IMMEDIATE job.step;
  END FOR;
END

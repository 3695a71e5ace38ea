-- Runs the level job, which replaces the table that the argument "target" names.
BEGIN
  FOR job AS SELECT explode(steps) AS step FROM (SELECT level_job(:target) AS steps) DO
    EXECUTE IMMEDIATE job.step;
  END FOR;
END

-- Defines the questions that read only one subtree, in the current database: a final layer that has its outline.
-- Each broadcasts a list of sections, of which a table has at most 100,000, and so prunes the other partitions.
BEGIN
  CREATE OR REPLACE FUNCTION outline_sections() RETURNS TABLE
  COMMENT 'The sections with the paths and with the entries of each node, and whether they hold rows below it.'
  RETURN SELECT id AS top, figure, section, bool_or(section >= sections.below) AS is_below
  FROM outline_ranges
  LATERAL VIEW explode(map('paths', paths_sections, 'entries', entries_sections)) AS figure, sections
  LATERAL VIEW explode(sequence(sections.own, sections.last)) AS section
  GROUP BY id, figure, section;

  CREATE OR REPLACE FUNCTION outline_subtree(node STRING, include_self BOOLEAN DEFAULT true) RETURNS TABLE
  COMMENT 'The paths that run through a node.'
  RETURN SELECT /*+ BROADCAST(near) */ center.* EXCEPT (position, section)
  FROM outline_paths center JOIN outline_sections() near ON near.section = center.section
  WHERE near.top = node AND near.figure = 'paths' AND array_contains(hierarchy, node) AND (include_self OR id <> node);

  CREATE OR REPLACE FUNCTION outline_facts_under(node STRING, include_self BOOLEAN DEFAULT false) RETURNS TABLE
  COMMENT 'The postings below a node, once per path.'
  RETURN SELECT /*+ BROADCAST(near) */ posting.* EXCEPT (position, section)
  FROM outline_costs posting
  JOIN outline_sections() near ON near.section = posting.section
  JOIN (
    SELECT /*+ BROADCAST(near) */ position
    FROM outline_paths center JOIN outline_sections() near ON near.section = center.section
    WHERE near.top = node AND near.figure = 'paths' AND array_contains(hierarchy, node) AND (include_self OR id <> node)
    GROUP BY position
  ) inside ON inside.position = posting.position
  WHERE near.top = node AND near.figure = 'entries' AND (include_self OR near.is_below);

  CREATE OR REPLACE FUNCTION outline_total_under(node STRING, include_self BOOLEAN DEFAULT false) RETURNS TABLE
  COMMENT 'One row with the number and the cents of the postings below a node. It reads no posting.'
  RETURN SELECT coalesce(sum(entries), 0) AS postings, if(sum(amounts) > 0, sum(cents), NULL) AS total_cents
  FROM (
    SELECT
      total_entries - if(include_self, 0, own_entries) AS entries,
      total_amounts - if(include_self, 0, own_amounts) AS amounts,
      total_cents - if(include_self, 0, own_cents) AS cents
    FROM outline_ranges WHERE id = node
  );
END

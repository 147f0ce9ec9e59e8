-- uses: staged_cells
-- Staged rows that lack a required value.
SELECT * EXCLUDE (cell) FROM staged_cells WHERE cell IS NULL AND column_name != 'issue_state'

-- uses: last_changes
SELECT * EXCLUDE (change_id, op, changed_at), change_id FROM last_changes WHERE op <> 'D'

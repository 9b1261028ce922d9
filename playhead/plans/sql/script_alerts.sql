SELECT DISTINCT ON (seq) *, 'Script Error: ' || coalesce(script_name, 'None') AS subject FROM script_errors

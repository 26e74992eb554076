SELECT *
FROM flag_history

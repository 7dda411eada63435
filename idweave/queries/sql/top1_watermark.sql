-- Greatest recorded file time of the crosswalk ledger.
SELECT max(modification_time) AS latest_modification_time FROM run_history WHERE job = 'crosswalk'

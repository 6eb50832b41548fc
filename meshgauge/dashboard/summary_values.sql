-- One row per numbered summary row and dimension, with the list of the row's values in it.
-- uses: core_summary
SELECT * EXCLUDE (lists), unnest(map_keys(lists)) AS dimension, unnest(map_values(lists)) AS run_values
FROM (
    SELECT *, row_number() OVER () AS run_no, MAP {
        'gateway_model': gateway_model,
        'extender_model': extender_model,
        'node_count': [node_count::VARCHAR],
        'optimizationtype': [optimizationtype],
        'partnerid': [partnerid],
        'dfsstate': [dfsstate],
        'regulatory_domain': [regulatory_domain],
        'trigger_type': coalesce(triggers, []),
        'device_firmware_version': device_firmwareversion,
        'app_version': [app_version],
        'solver_version': [solver_version],
        'bhtype': bhtype,
        'status': [status]
    } AS lists
    FROM core_summary
)

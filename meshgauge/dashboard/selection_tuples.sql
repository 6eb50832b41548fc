-- uses: core_summary
SELECT
    gateway_model, extender_model, node_count, optimizationtype, partnerid, dfsstate,
    regulatory_domain, triggers, device_firmwareversion, app_version, solver_version, bhtype, status,
    count(*) AS runs
FROM core_summary
GROUP BY ALL

-- uses: core_summary
SELECT
    a.*, b.*, c.*, d.*, e.*, f.*, g.*, h.*, i.*, j.*, k.*, l.*, m.*,
    count(*) AS runs,
    sum(channelchangeall)::BIGINT AS changed_runs,
    count(*) FILTER (islanded_nodes + dfsbadrecomm + bhmismatch > 0) AS faulty_runs
FROM
    core_summary run,
    (SELECT unnest(run.gateway_model) UNION SELECT 'All') a(gateway_model),
    (SELECT unnest(run.extender_model) UNION SELECT 'All') b(extender_model),
    (SELECT run.node_count::VARCHAR UNION SELECT 'All') c(node_count),
    (SELECT run.optimizationtype UNION SELECT 'All') d(optimizationtype),
    (SELECT run.partnerid UNION SELECT 'All') e(partnerid),
    (SELECT run.dfsstate UNION SELECT 'All') f(dfsstate),
    (SELECT run.regulatory_domain UNION SELECT 'All') g(regulatory_domain),
    (SELECT unnest(run.triggers) UNION SELECT 'All') h(trigger_type),
    (SELECT unnest(run.device_firmwareversion) UNION SELECT 'All') i(device_firmware_version),
    (SELECT run.app_version UNION SELECT 'All') j(app_version),
    (SELECT run.solver_version UNION SELECT 'All') k(solver_version),
    (SELECT unnest(run.bhtype) UNION SELECT 'All') l(bhtype),
    (SELECT run.status UNION SELECT 'All') m(status)
GROUP BY ALL

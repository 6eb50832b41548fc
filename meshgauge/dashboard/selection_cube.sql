-- uses: selection_tuples
SELECT DISTINCT a.*, b.*, c.*, d.*, e.*, f.*, g.*, h.*, i.*, j.*, k.*, l.*, m.*
FROM
    (FROM selection_tuples WHERE triggers IS NOT NULL) run,
    unnest(run.gateway_model || ['All']) a(gateway_model),
    unnest(run.extender_model || ['All']) b(extender_model),
    unnest([run.node_count::VARCHAR, 'All']) c(node_count),
    unnest([run.optimizationtype, 'All']) d(optimizationtype),
    unnest([run.partnerid, 'All']) e(partnerid),
    unnest([run.dfsstate, 'All']) f(dfsstate),
    unnest([run.regulatory_domain, 'All']) g(regulatory_domain),
    unnest(run.triggers || ['All']) h(trigger_type),
    unnest(run.device_firmwareversion || ['All']) i(device_firmware_version),
    unnest([run.app_version, 'All']) j(app_version),
    unnest([run.solver_version, 'All']) k(solver_version),
    unnest(run.bhtype || ['All']) l(bhtype),
    unnest([run.status, 'All']) m(status)

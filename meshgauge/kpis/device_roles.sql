-- uses: staged_records, flat_nodes
SELECT
    optimizationid,
    source_hour,
    nodemac,
    firmware AS device_firmwareversion,
    if(is_pod, false, claims_gateway) AS isgateway,
    if(claims_gateway AND NOT is_pod, model, NULL) AS gateway_model,
    if(claims_gateway IS FALSE, model, NULL) AS extender_model
FROM flat_nodes JOIN staged_records USING (row_no)
WHERE side = 'current'

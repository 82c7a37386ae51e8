-- Services by state in each health document.
WITH documents AS (
    SELECT report_id, CASE WHEN json_valid(body) THEN body::JSON -> 'services' END AS services
    FROM report_files
    WHERE kind = 'health'
), checks AS (
    SELECT report_id, [json_extract_string(service, 'status') FOR service IN json_extract(services, '$[*]')] AS states
    FROM documents
    WHERE json_type(services) = 'ARRAY'
)
SELECT report_id, len(states)::INT AS total,
       len([1 FOR state IN states IF state = 'healthy'])::INT AS healthy,
       len([1 FOR state IN states IF state = 'degraded'])::INT AS degraded,
       len([1 FOR state IN states IF state = 'unhealthy'])::INT AS unhealthy,
       CASE WHEN unhealthy > 0 THEN 'unhealthy' WHEN degraded > 0 THEN 'degraded' ELSE 'healthy' END AS overall_status
FROM checks

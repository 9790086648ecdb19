SELECT request_id, region, year, if(coalesce(region, '') = '', 'region', 'year') AS reason
FROM lookup_requests ANTI JOIN requests USING (request_id)

SELECT nclp::VARCHAR AS feature, nclp || '-' || min(nclp_name) AS label FROM nclp_naming GROUP BY nclp

SELECT * FROM {{processing_days}}

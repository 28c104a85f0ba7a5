strftime(timezone('UTC', kafka_timestamp), 'raw/year=%Y/month=%m/day=%d/hour=%H')

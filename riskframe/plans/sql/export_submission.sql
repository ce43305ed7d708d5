-- Each run's rows with probability and class.
SELECT DISTINCT run_name, TransactionID, isFraud AS probability, (isFraud >= 0.5)::INT AS prediction FROM run_scores

"""Models trained on outage data with Spark ML or plain aggregations.

Predictive models train only on data before a cut-off and provide a backtest function that evaluates them on
later data. Only model parameters are ever collected to the driver.
"""

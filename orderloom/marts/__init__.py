"""The star schema and the four reports built on its fact table.

The payment statuses included in "orders" and "revenue" vary by report and are documented on each
function. Amounts are summed without currency conversion.
"""

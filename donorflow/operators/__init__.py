"""DataFrame -> DataFrame operators of the donor migration."""

SELECT COLUMNS('^ids_'), numero_chiamate FROM ${mart_victims}

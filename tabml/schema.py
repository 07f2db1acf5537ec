"""Column roles of the customer table and the feature layout built from them."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructType

# The 21 columns of the daily customer CSV, in file order.
CSV_COLUMNS = (
    "customerID", "gender", "SeniorCitizen", "Partner", "Dependents", "tenure",
    "PhoneService", "MultipleLines", "InternetService", "OnlineSecurity",
    "OnlineBackup", "DeviceProtection", "TechSupport", "StreamingTV",
    "StreamingMovies", "Contract", "PaperlessBilling", "PaymentMethod",
    "MonthlyCharges", "TotalCharges", "Churn",
)

# Typed CSV columns; every other CSV column is text.
CSV_TYPES = {"SeniorCitizen": "int", "tenure": "int", "MonthlyCharges": "double"}

# Columns added when an extract file is loaded; they are never features.
LOAD_COLUMNS = ("extract_date", "loaded_at", "source_file")

# Name of the coerced TotalCharges value.
TOTAL_CHARGES = "total_charges"


@dataclass(frozen=True)
class FeatureSpec:
    """Which input column plays which part in the churn model.

    Columns that are not the id, the label, numeric, one-hot or load columns
    become ordinal features in schema order, so a new input column turns into
    a feature without code changes (the cardinality guard catches id-like ones).
    """

    id_col: str = "customerID"
    label: str = "Churn"
    numeric: tuple[str, ...] = ("tenure", "MonthlyCharges", "TotalCharges")
    one_hot: tuple[str, ...] = ("PaymentMethod", "Contract", "InternetService")
    load: tuple[str, ...] = LOAD_COLUMNS
    ordinal: tuple[str, ...] | None = None
    positive_label: str | None = None
    # Numeric columns whose cleaned value lives under another name.
    renamed: dict = field(default_factory=lambda: {"TotalCharges": TOTAL_CHARGES})

    def ordinal_columns(self, schema: StructType) -> tuple[str, ...]:
        """Ordinal feature columns: listed ones, else every unassigned column in schema order."""
        if self.ordinal is not None:
            return tuple(self.ordinal)
        taken = {self.id_col, self.label, *self.numeric, *self.one_hot, *self.load,
                 *self.renamed.values()}
        return tuple(f.name for f in schema.fields if f.name not in taken)

    def categorical_columns(self, schema: StructType) -> tuple[str, ...]:
        """One-hot columns, then ordinal columns."""
        return tuple(self.one_hot) + self.ordinal_columns(schema)

    def numeric_sources(self) -> tuple[str, ...]:
        """Columns holding the cleaned numeric values, in layout order."""
        return tuple(self.renamed.get(c, c) for c in self.numeric)

    def feature_columns(self, schema: StructType) -> tuple[str, ...]:
        """Input columns that feed the features, in layout order."""
        return tuple(self.one_hot) + self.ordinal_columns(schema) + tuple(self.numeric)

    def role(self, name: str, schema: StructType) -> str:
        """Role of one column: id, label, numeric, one_hot, load, ordinal or unused."""
        if name == self.id_col:
            return "id"
        if name == self.label:
            return "label"
        if name in self.numeric:
            return "numeric"
        if name in self.one_hot:
            return "one_hot"
        if name in self.load:
            return "load"
        if name in self.ordinal_columns(schema):
            return "ordinal"
        return "unused"


DEFAULT_SPEC = FeatureSpec()

"""Default job domain catalog, used when a data folder does not provide one."""

from pyspark.sql import DataFrame, SparkSession

from prefmatch.sources import schemas

# Job domains of a technology employer, as category -> {id: title}. Postings reference domains by title.
DOMAINS = {
    "R&D / Engineering": {
        "software": "Software",
        "hardware": "Hardware",
        "firmware": "Firmware",
        "devops": "DevOps",
        "production_engineering": "Production Engineering",
        "sre": "SRE",
        "qa": "QA",
        "automation": "Automation",
        "systems": "Systems",
        "cybersecurity": "Cybersecurity",
        "mechanical": "Mechanical",
        "security": "Security",
    },
    "Data & Research": {
        "research": "Research",
        "data_engineering": "Data Engineering",
        "data_science": "Data Science",
        "data_analytics_bi": "Data Analytics / BI",
        "machine_learning_ai": "Machine Learning / AI",
    },
    "Product & Business": {
        "product_management": "Product Management",
        "project_management": "Project Management",
        "program_management": "Program Management",
        "business_analysis": "Business Analysis",
        "business_development": "Business Development",
        "operations": "Operations",
        "customer_success_support": "Customer Success / Support",
    },
    "Sales & Corporate": {
        "sales": "Sales",
        "marketing": "Marketing",
        "finance": "Finance",
        "legal": "Legal",
        "hr_people": "HR / People",
        "it_sysadmin": "IT / SysAdmin",
        "procurement_supply_chain": "Procurement / Supply Chain",
    },
    "Design": {
        "product_design": "Product Design",
        "ux_ui_design": "UX/UI Design",
        "visual_creative_design": "Visual / Creative Design",
    },
}


def default_catalog(spark: SparkSession) -> DataFrame:
    rows = [
        (category_no, category, list(titles.items()))
        for category_no, (category, titles) in enumerate(DOMAINS.items(), 1)
    ]
    return spark.createDataFrame(rows, schemas.DOMAIN_CATALOG)

"""Common personal names, from which surrogates of names are taken.

Each group holds names of one script and gender, or family names.  No name is in two groups.
"""

from __future__ import annotations

from collections import defaultdict

WOMEN = """Ada Amy Ann Eva Ida Ina Kim Lea Mia Ute Zoe Anna Anne Cora Elsa Emma Gina Ines Jana Jane Lara Lisa Lucy Mary
Nina Nora Rosa Ruth Sara Vera Alice Carla Chloe Clara Diana Elena Emily Erika Freya Grace Heidi Helen Irene Julia Karen
Laura Linda Lucía Maria María Marie Marta Nancy Paula Petra Sarah Sofía Susan Amelia Astrid Carmen Claire Esther Ingrid
Isabel Louise Monika Olivia Sabine Sandra Sophie Ursula Barbara Camille Dorothy Eleanor Jessica Juliane Martina Michèle
Natalie Pauline Rebecca Susanne Theresa Victoria Angelika Caroline Danielle Gabriela Jennifer Margaret
Patricia Veronica Christina Elizabeth Francisca Katharina Stephanie Valentina""".split()
MEN = """Ben Jan Jim Leo Max Ned Sam Tim Tom Uwe Adam Alan Carl Emil Eric Erik Finn Fred Hans Hugo Ivan Jack Jean John José
Juan Karl Kurt Luis Marc Mark Noah Otto Owen Paul Olaf Aaron Bernd Brian Bruno David Diego Frank Harry Henry Jacob
James Jesús Jonas Jorge Kevin Klaus Lucas Oscar Pablo Pedro Peter Simon Andrés Arthur Daniel Dieter Edward Felipe Fritz
George Gerard Günter Javier Jürgen Manuel Martin Miguel Philip Robert Samuel Stefan Thomas Walter Andreas Anthony
Antonio Charles Gustavo Heinrich Hermann Joachim Leonard Matthew Michael Patrick Richard Ricardo Vincent Wilhelm
Wolfgang Alexander Benjamin Christian Ferdinand Francisco Frederick Jonathan Matthias Sebastian""".split()
FAMILIES = """Cox Fox Kay Lee May Ray Roy Bell Cole Diaz Ford Gray Hahn Hill Koch Lang Long Paz Ruiz Webb Wolf Wood Adams
Bauer Baker Braun Brown Busch Clark Costa Davis Evans Green Jones Klein Kelly Lopez Mayer Meyer Moore Muñoz Núñez
Ortiz Smith Weber White Young Becker Bernard Carter Cooper Dubois Durand Fisher García Harris Hansen Keller Krause
Lehmann López Martín Miller Moreau Morgan Müller Parker Pérez Romero Schulz Taylor Torres Turner Vargas Wagner Walker
Watson Wilson Winter Bennett Álvarez Edwards Fischer Fournier Hoffman Hughes Jackson Jiménez Johnson
Lambert Laurent Navarro Phillips Ramírez Roberts Sánchez Schmidt Schmitz Schubert Schwarz Stewart Vázquez Williams
Zimmer Anderson Campbell Gutiérrez Hartmann Hernández Hoffmann Lefebvre Martínez Mitchell Richardson Robinson Rodríguez
Schneider Schröder Thompson Bergmann Castillo Fernández González Harrison Petersen Rousseau Sullivan Zimmermann""".split()
RUSSIAN_WOMEN = "Анна Вера Инна Нина Алла Елена Дарья Мария Ольга Ирина Галина Марина Оксана Татьяна Наталья Людмила".split()
RUSSIAN_MEN = "Иван Олег Петр Егор Глеб Борис Антон Игорь Павел Роман Андрей Сергей Максим Никита Дмитрий Алексей Николай".split()
RUSSIAN_FAMILIES = """Белов Попов Орлов Жуков Серов Волков Иванов Петров Козлов Павлов Соколов Смирнов Лебедев Новиков
Морозов Соловьев Васильев Кузнецов Виноградов""".split()

GROUPS = [WOMEN, MEN, FAMILIES, RUSSIAN_WOMEN, RUSSIAN_MEN, RUSSIAN_FAMILIES, [name + "а" for name in RUSSIAN_FAMILIES]]
# A name is exchanged for one of its group and length; fewer than this many give no choice.
FEWEST = 4


def interchangeable() -> dict[str, list[str]]:
    """Each name, in lower case, with the names of its group and length, itself included."""
    found = {}
    for group in GROUPS:
        by_length = defaultdict(list)
        for name in group:
            by_length[len(name)].append(name.lower())
        for names in by_length.values():
            if len(names) >= FEWEST:
                found |= dict.fromkeys(names, names)
    return found

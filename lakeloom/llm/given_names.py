"""Common given names by gender and script."""

GIVEN_NAMES = {
    ("female", "latin"): """
        Abigail Adele Adriana Agnes Agnieszka Aisha Alejandra Alessandra Alexandra Alice Alicia Alina Alison Amanda Amelia
        Amina Amy Ana Anastasia Andrea Angela Angelina Anita Anja Anke Ann Anna Anne Annette Annika Antonia Astrid Ayşe
        Barbara Beatrice Beatriz Bianca Birgit Brenda Bridget Brigitte Camila Camille Carla Carmen Carol Caroline Catherine
        Cecilia Charlotte Chiara Chloe Christina Christine Claire Clara Claudia Cynthia Daniela Deborah Denise Diana Donna
        Doris Dorothy Ebru Edith Eileen Elena Eleanor Elif Elisa Elisabeth Elizabeth Ella Ellen Emily Emma Erika Esther Eva
        Evelyn Fatima Fatma Fernanda Fiona Florence Frances Franziska Frida Gabriela Gabriele Giulia Gloria Grace Greta
        Hannah Heather Heidi Heike Helen Helena Helga Ingrid Irene Isabel Isabella Jacqueline Jana Jane Janet Jennifer
        Jessica Joan Joanna Johanna Josephine Joyce Judith Julia Julie Juliette Karen Karin Katarzyna Kate Katharina
        Katherine Kathleen Katrin Kelly Kimberly Kirsten Kristina Larissa Laura Lea Leila Lena Leonie Linda Lisa Lorena Louise
        Lucia Lucy Luisa Magdalena Manuela Margaret Maria Mariam Marie Marina Marta Martha Martina Mary Mathilde Megan
        Melanie Melissa Mia Michelle Miriam Mónica Monica Monika Nadia Nancy Natalia Natalie Nicole Nina Nora Olga Olivia
        Pamela Patricia Paula Petra Priya Rachel Rebecca Renate Rita Rosa Rosemary Ruth Sabine Samantha Sandra Sara Sarah
        Silvia Simone Sofia Sonja Sophia Sophie Stefanie Stephanie Susan Susanne Svetlana Sylvia Tamara Tatiana Teresa Theresa
        Ursula Valentina Valeria Vanessa Vera Veronica Victoria Virginia Wendy Yasmin Yolanda Yvonne Zainab Zoe Zofia""",
    ("male", "latin"): """
        Aaron Abdullah Adam Adrian Ahmed Alan Albert Alejandro Alessandro Alexander Alfred Ali Alberto Andreas Andrés Andrew
        Andrzej Anthony Antoine Antonio Arthur Axel Benjamin Bernard Bernd Bernhard Björn Boris Brandon Brian Bruno Bryan
        Carl Carlos Charles Christian Christoph Christopher Claude Craig Daniel Dario David Dennis Diego Dieter Dirk
        Dmitri Dominic Donald Douglas Edgar Eduardo Edward Emil Emmanuel Enrique Eric Erik Ernst Ethan Eugene Fabian Felipe
        Felix Fernando Florian Francesco Francis Francisco François Frank Franz Frederick Friedrich Gabriel Gary Geoffrey
        George Gerald Gerhard Giovanni Giuseppe Gonzalo Gordon Gregory Guillaume Günter Gustav Hans Harald Harold Harry
        Hassan Heinrich Heinz Helmut Henri Henry Herbert Hermann Horst Howard Hugo Hussein Ian Ibrahim Igor Ivan Jack Jacob
        Jacques Jakob James Jan Jason Javier Jean Jeffrey Jens Jeremy Jerome Jesús Joachim João Johann Johannes John Jonas
        Jonathan Jordan Jorge José Jose Joseph Joshua Juan Julian Jürgen Justin Karl Keith Kenneth Kevin Klaus Krzysztof Kurt
        Larry Lars Lawrence Leon Leonard Leonardo Lorenzo Louis Luca Lucas Ludwig Luis Lukas Manfred Manuel Marc Marcel Marco
        Marcus Mario Mark Markus Martin Mateo Matteo Matthew Matthias Maurice Maximilian Mehmet Michael Michel Miguel
        Mohamed Mohammed Muhammad Mustafa Nathan Neil Nicholas Nicolas Niklas Nikolai Norbert Oliver Olivier Omar Oscar Otto
        Pablo Paolo Pascal Patrick Paul Pavel Pedro Peter Philip Philipp Philippe Pierre Piotr Rafael Rainer Ralf Ralph Raúl
        Raymond Reinhard Ricardo Richard Robert Roberto Rodrigo Roger Roland Ronald Rudolf Russell Ryan Samuel Scott Sean
        Sebastian Sergei Sergio Simon Stefan Stephen Steven Stuart Sven Terence Theodor Theodore Thomas Timothy Tobias
        Tomasz Ulrich Uwe Vincent Vladimir Walter Werner Wilhelm William Wolfgang Xavier Yusuf Yves Zachary""",
    ("female", "cyrillic"): """
        Александра Алина Алиса Алла Анастасия Анна Антонина Валентина Валерия Варвара Вера Вероника Виктория Галина Дарья
        Диана Ева Евгения Екатерина Елена Елизавета Жанна Зинаида Зоя Инна Ирина Карина Кира Ксения Лариса Лидия Людмила
        Маргарита Марина Мария Надежда Наталья Нина Оксана Олеся Ольга Полина Раиса Светлана София Тамара Татьяна Ульяна
        Юлия Яна""",
    ("male", "cyrillic"): """
        Александр Алексей Анатолий Андрей Антон Аркадий Артём Борис Вадим Валентин Валерий Василий Виктор Виталий Владимир
        Владислав Вячеслав Геннадий Георгий Григорий Даниил Денис Дмитрий Евгений Егор Иван Игорь Илья Кирилл Константин
        Леонид Максим Матвей Михаил Никита Николай Олег Павел Пётр Роман Руслан Семён Сергей Станислав Степан Тимур Фёдор
        Юрий Яков Ярослав""",
}
GIVEN_NAMES = {group: names.split() for group, names in GIVEN_NAMES.items()}

#: Names that are also places or words; on their own they denote no person.
ALSO_WORDS = set("""
    Charlotte Christian Florence Frank Gloria Grace Heather Jack Jordan Mark Victoria Virginia Jean Art Вера Надежда Роман
    """.split())
